-- Quartiles, whiskers and outliers of payment counts per class among trimmed profiles.
WITH profile AS (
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
    SELECT is_fraudster, CAST(transaction_count AS DOUBLE) AS v FROM profile
    WHERE total_amount_usd < (SELECT quantile_cont(total_amount_usd, 0.99) FROM profile)
      AND is_fraudster IS NOT NULL AND transaction_count IS NOT NULL
), q AS (
    SELECT is_fraudster, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM trimmed GROUP BY is_fraudster
), w AS (
    SELECT q.*, (SELECT min(v) FROM trimmed t WHERE t.is_fraudster = q.is_fraudster AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
           (SELECT max(v) FROM trimmed t WHERE t.is_fraudster = q.is_fraudster AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
    FROM q
)
SELECT is_fraudster, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM trimmed t WHERE t.is_fraudster = w.is_fraudster AND (v < lower_whisker OR v > upper_whisker)) AS outliers
FROM w
