-- Short names (15 characters) by exact account code or exact merchant code.
SELECT 'code' AS kind, u.country AS code, substring(min(c.name), 1, 15) AS short_name
FROM (SELECT DISTINCT country FROM users WHERE country IS NOT NULL) u LEFT JOIN countries c ON c.code = u.country
GROUP BY u.country
UNION ALL
SELECT 'code3', t.merchant_country, substring(min(c.name), 1, 15)
FROM (SELECT DISTINCT merchant_country FROM transactions WHERE merchant_country IS NOT NULL) t
LEFT JOIN countries c ON c.code3 = t.merchant_country
GROUP BY t.merchant_country
