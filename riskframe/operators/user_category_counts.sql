-- Payments per account, one-hot feature and exact category.
SELECT user_id, feature, category, count(*) AS n FROM (
    SELECT user_id, 'currency' AS feature, currency AS category FROM transactions
    UNION ALL SELECT user_id, 'merchant_country', merchant_country FROM transactions
    UNION ALL SELECT user_id, 'source', source FROM transactions
    UNION ALL SELECT user_id, 'state', state FROM transactions
) WHERE category IS NOT NULL GROUP BY user_id, feature, category
