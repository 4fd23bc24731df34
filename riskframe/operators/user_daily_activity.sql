-- Payments, dollars and currencies per account and day.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month HAVING min(usd_per_unit) = max(usd_per_unit)
), priced AS (
    SELECT t.user_id, t.amount, t.currency, CAST(t.created_date AS DATE) AS day,
           coalesce(t.amount_usd * 0.01, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent)) AS usd
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
)
SELECT user_id, day, count(*) AS payments, count(amount) AS payments_with_amount,
       coalesce(sum(usd), 0.0) AS amount_usd, count(DISTINCT currency) AS currencies
FROM priced GROUP BY user_id, day
