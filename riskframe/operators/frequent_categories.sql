-- Categories above 0.1% of their feature's non-NULL values.
WITH c AS (
    SELECT feature, category, count(*) AS n FROM (
        SELECT 'currency' AS feature, currency AS category FROM transactions
        UNION ALL SELECT 'merchant_country', merchant_country FROM transactions
        UNION ALL SELECT 'source', source FROM transactions
        UNION ALL SELECT 'state', state FROM transactions
    ) WHERE category IS NOT NULL GROUP BY feature, category
)
SELECT feature, category, n, n / sum(n) OVER (PARTITION BY feature) AS share
FROM c QUALIFY n / sum(n) OVER (PARTITION BY feature) > 0.001
