-- The 12 payment columns, dollars from cents, country name, currency details, fraudster flag.
SELECT t.currency, t.amount, t.state, t.created_date, t.merchant_category, t.merchant_country,
       t.entry_method, t.user_id, t.type, t.source, t.id, t.amount_usd * 0.01 AS amount_usd,
       c.name AS merchant_country_name, cd.is_crypto, cd.exponent,
       t.user_id IN (SELECT user_id FROM fraudsters WHERE user_id IS NOT NULL) AS is_fraudster
FROM transactions t
LEFT JOIN currency_details cd ON cd.ccy = t.currency
LEFT JOIN countries c ON upper(c.code3) = upper(t.merchant_country)
