-- Exact-code left join to the currency table.
SELECT t.id, t.currency, cd.is_crypto, cd.exponent
FROM transactions t LEFT JOIN currency_details cd ON cd.ccy = t.currency
