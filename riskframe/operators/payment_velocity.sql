-- Payments and imputed dollars of the same account in the 24 hours up to each payment.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month HAVING min(usd_per_unit) = max(usd_per_unit)
), priced AS (
    SELECT t.id, t.user_id, t.created_date,
           coalesce(t.amount_usd * 0.01, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent)) AS usd
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
)
SELECT id, user_id, created_date,
       count(*) OVER w AS payments_window,
       coalesce(sum(coalesce(usd, 0.0)) OVER w, 0.0) AS amount_usd_window
FROM priced
WINDOW w AS (PARTITION BY user_id ORDER BY created_date RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
