-- Count, total and median for payments of accounts in the user table.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month HAVING min(usd_per_unit) = max(usd_per_unit)
), priced AS (
    SELECT t.user_id, t.amount, coalesce(t.amount_usd * 0.01, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent)) AS usd
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
    WHERE t.user_id IN (SELECT id FROM users)
)
SELECT user_id, count(amount) AS transaction_count, coalesce(sum(usd), 0.0) AS total_amount_usd,
       quantile_cont(usd, 0.5) AS median_amount_usd
FROM priced GROUP BY user_id
