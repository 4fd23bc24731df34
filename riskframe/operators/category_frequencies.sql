-- Rows per value of each descriptive column, ranked most frequent first.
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
)
SELECT column_name, category, sum(n) AS n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY sum(n) DESC, category) AS INTEGER) AS rank
FROM counts GROUP BY column_name, category
