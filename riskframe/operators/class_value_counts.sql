-- Value counts per class of payment columns and of trimmed profiles.
WITH enriched AS (
    SELECT t.currency, t.amount, t.state, t.created_date, t.merchant_category, t.merchant_country,
           t.entry_method, t.user_id, t.type, t.source, t.id, t.amount_usd * 0.01 AS amount_usd,
           c.name AS merchant_country_name, cd.is_crypto, cd.exponent,
           t.user_id IN (SELECT user_id FROM fraudsters WHERE user_id IS NOT NULL) AS is_fraudster
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN countries c ON upper(c.code3) = upper(t.merchant_country)
),
profile AS (
    WITH rates AS (
        SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
        FROM fx_rates
        GROUP BY currency, rate_month
        HAVING min(usd_per_unit) = max(usd_per_unit)
    ),
    priced AS (
        SELECT t.user_id, t.amount, t.created_date,
               coalesce(t.amount_usd * 0.01,
                        t.amount * r.usd_per_unit * pow(10.0, -cd.exponent)) AS usd
        FROM transactions t
        LEFT JOIN currency_details cd ON cd.ccy = t.currency
        LEFT JOIN rates r ON r.currency = t.currency
                         AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
    ),
    agg AS (
        SELECT user_id,
               count(amount) AS transaction_count,
               CASE WHEN count(*) > 1
                    THEN date_diff('microsecond', min(created_date), max(created_date))
                         // ((count(*) - 1) * 3600000000)
               END AS mean_transaction_period,
               coalesce(sum(usd), 0.0) AS total_amount_usd,
               quantile_cont(usd, 0.5) AS median_amount_usd
        FROM priced
        GROUP BY user_id
    ),
    u AS (
        SELECT du.*, c.name AS country_name
        FROM (SELECT DISTINCT * FROM users) du
        JOIN countries c ON c.code = du.country
    )
    SELECT coalesce(u.id, a.user_id) AS id, u.has_email, u.phone_country, u.is_fraudster,
           u.terms_version, u.created_date, u.state, u.country, u.birth_year, u.kyc,
           u.failed_sign_in_attempts, u.country_name,
           a.transaction_count, a.mean_transaction_period, a.total_amount_usd, a.median_amount_usd
    FROM u FULL OUTER JOIN agg a ON u.id = a.user_id
),
trimmed AS (
    SELECT * FROM profile WHERE total_amount_usd < (SELECT quantile_cont(total_amount_usd, 0.99) FROM profile)
)
SELECT 'transactions' AS source, column_name, is_fraudster, category, count(*) AS n FROM (
    SELECT is_fraudster, 'state' AS column_name, state AS category FROM enriched
    UNION ALL SELECT is_fraudster, 'merchant_category', merchant_category FROM enriched
    UNION ALL SELECT is_fraudster, 'merchant_country_name', merchant_country_name FROM enriched
    UNION ALL SELECT is_fraudster, 'currency', currency FROM enriched
    UNION ALL SELECT is_fraudster, 'entry_method', entry_method FROM enriched
    UNION ALL SELECT is_fraudster, 'type', type FROM enriched
    UNION ALL SELECT is_fraudster, 'source', source FROM enriched
) WHERE category IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'users', column_name, is_fraudster, category, count(*) FROM (
    SELECT is_fraudster, 'has_email' AS column_name, CAST(has_email AS VARCHAR) AS category FROM trimmed
    UNION ALL SELECT is_fraudster, 'kyc', kyc FROM trimmed
    UNION ALL SELECT is_fraudster, 'country_name', country_name FROM trimmed
) WHERE category IS NOT NULL AND is_fraudster IS NOT NULL GROUP BY ALL
