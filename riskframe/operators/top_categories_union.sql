-- Fraudster top ten then the normal list's new categories, with both counts.
WITH enriched AS (
    SELECT t.currency, t.amount, t.state, t.created_date, t.merchant_category, t.merchant_country,
           t.entry_method, t.user_id, t.type, t.source, t.id, t.amount_usd * 0.01 AS amount_usd,
           c.name AS merchant_country_name, cd.is_crypto, cd.exponent,
           t.user_id IN (SELECT user_id FROM fraudsters WHERE user_id IS NOT NULL) AS is_fraudster
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN countries c ON upper(c.code3) = upper(t.merchant_country)
),
long AS (
    SELECT is_fraudster, column_name, category FROM (
        SELECT is_fraudster, 'state' AS column_name, state AS category FROM enriched
        UNION ALL SELECT is_fraudster, 'merchant_category', merchant_category FROM enriched
        UNION ALL SELECT is_fraudster, 'merchant_country_name', merchant_country_name FROM enriched
        UNION ALL SELECT is_fraudster, 'currency', currency FROM enriched
        UNION ALL SELECT is_fraudster, 'entry_method', entry_method FROM enriched
        UNION ALL SELECT is_fraudster, 'type', type FROM enriched
        UNION ALL SELECT is_fraudster, 'source', source FROM enriched
    ) WHERE category IS NOT NULL
), counts AS (
    SELECT column_name, is_fraudster, category, count(*) AS n FROM long GROUP BY ALL
),
ranked AS (
    SELECT column_name, is_fraudster, category, n,
           row_number() OVER (PARTITION BY column_name, is_fraudster ORDER BY n DESC, category) AS rank
    FROM counts
), top AS (SELECT * FROM ranked WHERE rank <= 10), firsts AS (
    SELECT column_name, category, min(CASE WHEN is_fraudster THEN 0 ELSE 1 END * 100 + rank) AS pos FROM top GROUP BY ALL
), cross_counts AS (
    SELECT column_name, category,
           coalesce(sum(n) FILTER (WHERE is_fraudster), 0) AS fraudster,
           coalesce(sum(n) FILTER (WHERE NOT is_fraudster), 0) AS normal
    FROM counts GROUP BY ALL
)
SELECT f.column_name, CAST(row_number() OVER (PARTITION BY f.column_name ORDER BY f.pos) AS INTEGER) AS position,
       f.category, CAST(c.fraudster AS BIGINT) AS fraudster, CAST(c.normal AS BIGINT) AS normal
FROM firsts f JOIN cross_counts c USING (column_name, category)
