-- Case-insensitive three-letter code join; a repeated code repeats the payment.
SELECT t.id, t.merchant_country, c.name AS merchant_country_name
FROM transactions t LEFT JOIN countries c ON upper(c.code3) = upper(t.merchant_country)
