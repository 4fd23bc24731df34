-- Gaussian kernel density per variable and class on a 100-point grid.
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
    SELECT * FROM profile WHERE total_amount_usd < (SELECT quantile_cont(total_amount_usd, 0.99) FROM profile)
),
vals AS (
    SELECT is_fraudster, 'total_amount_usd' AS variable, total_amount_usd AS v FROM trimmed
    UNION ALL SELECT is_fraudster, 'median_amount_usd', median_amount_usd FROM trimmed
    UNION ALL SELECT is_fraudster, 'birth_year', CAST(birth_year AS DOUBLE) FROM trimmed
), v AS (SELECT * FROM vals WHERE v IS NOT NULL AND is_fraudster IS NOT NULL),
s AS (
    SELECT variable, is_fraudster, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi
    FROM v GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0
), g AS (
    SELECT s.*, sd * pow(CAST(n AS DOUBLE), -0.2) AS b, CAST(k AS INTEGER) AS k FROM s, range(100) t(k)
), x AS (SELECT *, lo - 2 * b + k * (hi - lo + 4 * b) / 99 AS x FROM g)
SELECT x.variable, x.is_fraudster, x.k, x.x,
       avg(exp(-(x.x - v.v) * (x.x - v.v) / (2 * x.b * x.b)) / (x.b * sqrt(2 * pi()))) AS density
FROM x JOIN v ON v.variable = x.variable AND v.is_fraudster = x.is_fraudster
GROUP BY x.variable, x.is_fraudster, x.k, x.x
