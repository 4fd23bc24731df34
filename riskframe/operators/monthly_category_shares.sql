-- Category shares per month and class.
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
    SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, is_fraudster, feature, category FROM (
        SELECT created_date, is_fraudster, 'currency' AS feature, currency AS category FROM enriched
        UNION ALL SELECT created_date, is_fraudster, 'merchant_country', merchant_country FROM enriched
        UNION ALL SELECT created_date, is_fraudster, 'source', source FROM enriched
        UNION ALL SELECT created_date, is_fraudster, 'state', state FROM enriched
    ) WHERE category IS NOT NULL
), c AS (SELECT month, is_fraudster, feature, category, count(*) AS n FROM long GROUP BY ALL)
SELECT month, is_fraudster, feature, category, n, n / sum(n) OVER (PARTITION BY month, is_fraudster, feature) AS share FROM c
