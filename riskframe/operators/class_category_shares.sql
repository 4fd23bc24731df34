-- Percentage per category within each class after folding below 1%.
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
totals AS (
    SELECT column_name, is_fraudster, sum(n) AS t FROM counts GROUP BY ALL
), flagged AS (
    SELECT c.*, c.n < 0.01 * tt.t AS small FROM counts c JOIN totals tt USING (column_name, is_fraudster)
), k AS (
    SELECT column_name, is_fraudster, count(*) FILTER (WHERE small) AS nsmall FROM flagged GROUP BY ALL
), merged AS (
    SELECT column_name, is_fraudster,
           CASE WHEN small AND nsmall >= 2 THEN 'OTHER' ELSE category END AS category, CAST(sum(n) AS BIGINT) AS n
    FROM flagged JOIN k USING (column_name, is_fraudster) GROUP BY ALL
)
SELECT column_name, is_fraudster, category, 100.0 * n / sum(n) OVER (PARTITION BY column_name, is_fraudster) AS pct
FROM merged
