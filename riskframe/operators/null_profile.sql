-- Missing values per column of the enriched payments.
WITH enriched AS (
    SELECT t.currency, t.amount, t.state, t.created_date, t.merchant_category, t.merchant_country,
           t.entry_method, t.user_id, t.type, t.source, t.id, t.amount_usd * 0.01 AS amount_usd,
           c.name AS merchant_country_name, cd.is_crypto, cd.exponent,
           t.user_id IN (SELECT user_id FROM fraudsters WHERE user_id IS NOT NULL) AS is_fraudster
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN countries c ON upper(c.code3) = upper(t.merchant_country)
)
SELECT 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'created_date' AS column_name, count(*) FILTER (WHERE created_date IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'merchant_category' AS column_name, count(*) FILTER (WHERE merchant_category IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'merchant_country' AS column_name, count(*) FILTER (WHERE merchant_country IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'entry_method' AS column_name, count(*) FILTER (WHERE entry_method IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'source' AS column_name, count(*) FILTER (WHERE source IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'amount_usd' AS column_name, count(*) FILTER (WHERE amount_usd IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'merchant_country_name' AS column_name, count(*) FILTER (WHERE merchant_country_name IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'is_crypto' AS column_name, count(*) FILTER (WHERE is_crypto IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'exponent' AS column_name, count(*) FILTER (WHERE exponent IS NULL) AS missing FROM enriched
UNION ALL
SELECT 'is_fraudster' AS column_name, count(*) FILTER (WHERE is_fraudster IS NULL) AS missing FROM enriched
