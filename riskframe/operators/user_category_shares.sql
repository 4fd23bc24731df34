-- Per account and feature, shares over the kept categories (pruned before
-- normalising); all NULL when the account has no kept value for the feature.
WITH long AS (
    SELECT user_id, feature, category FROM (
        SELECT user_id, 'currency' AS feature, currency AS category FROM transactions
        UNION ALL SELECT user_id, 'merchant_country', merchant_country FROM transactions
        UNION ALL SELECT user_id, 'source', source FROM transactions
        UNION ALL SELECT user_id, 'state', state FROM transactions
    ) WHERE category IS NOT NULL
), freq AS (
    SELECT feature, category, count(*) AS n FROM long GROUP BY feature, category
), kept AS (
    SELECT feature, category FROM freq QUALIFY n / sum(n) OVER (PARTITION BY feature) > 0.001
), counts AS (
    SELECT l.user_id, l.feature, l.category, count(*) AS n
    FROM long l JOIN kept k ON k.feature = l.feature AND k.category = l.category
    GROUP BY l.user_id, l.feature, l.category
), totals AS (
    SELECT user_id, feature, sum(n) AS t FROM counts GROUP BY user_id, feature
), accounts AS (SELECT DISTINCT user_id FROM transactions)
SELECT a.user_id, k.feature, k.category,
       CASE WHEN tt.t > 0 THEN coalesce(c.n, 0) / tt.t END AS share
FROM accounts a CROSS JOIN kept k
LEFT JOIN totals tt ON tt.user_id = a.user_id AND tt.feature = k.feature
LEFT JOIN counts c ON c.user_id = a.user_id AND c.feature = k.feature AND c.category = k.category
