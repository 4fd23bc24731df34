-- 2-D histograms (10 x 10 bins over both classes' range) of complete profiles.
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
cc AS (
    SELECT CASE WHEN is_fraudster THEN 'Fraudster' ELSE 'Normal' END AS class,
           CAST(transaction_count AS DOUBLE) AS c, total_amount_usd AS t, median_amount_usd AS m
    FROM profile
    WHERE id IS NOT NULL AND has_email IS NOT NULL AND phone_country IS NOT NULL AND is_fraudster IS NOT NULL
      AND terms_version IS NOT NULL AND created_date IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
      AND birth_year IS NOT NULL AND kyc IS NOT NULL AND failed_sign_in_attempts IS NOT NULL AND country_name IS NOT NULL
      AND transaction_count IS NOT NULL AND mean_transaction_period IS NOT NULL AND total_amount_usd IS NOT NULL
      AND median_amount_usd IS NOT NULL
), r AS (
    SELECT min(c) AS lc, max(c) AS hc, min(t) AS lt, max(t) AS ht, min(m) AS lm, max(m) AS hm FROM cc
), b AS (
    SELECT class,
           CASE WHEN hc = lc THEN 0 ELSE least(CAST(floor(10 * (c - lc) / (hc - lc)) AS INTEGER), 9) END AS bc,
           CASE WHEN ht = lt THEN 0 ELSE least(CAST(floor(10 * (t - lt) / (ht - lt)) AS INTEGER), 9) END AS bt,
           CASE WHEN hm = lm THEN 0 ELSE least(CAST(floor(10 * (m - lm) / (hm - lm)) AS INTEGER), 9) END AS bm
    FROM cc, r
)
SELECT 'transaction_count' AS x_var, 'total_amount_usd' AS y_var, class, bc AS x_bin, bt AS y_bin, count(*) AS n FROM b GROUP BY ALL
UNION ALL
SELECT 'transaction_count', 'median_amount_usd', class, bc, bm, count(*) FROM b GROUP BY ALL
UNION ALL
SELECT 'total_amount_usd', 'median_amount_usd', class, bt, bm, count(*) FROM b GROUP BY ALL
