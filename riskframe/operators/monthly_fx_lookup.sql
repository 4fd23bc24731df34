-- Month-start rate per payment; a pair with two different rates has none.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month
    HAVING min(usd_per_unit) = max(usd_per_unit)
)
SELECT t.id, t.currency, CAST(date_trunc('month', t.created_date) AS DATE) AS rate_month, r.usd_per_unit
FROM transactions t
LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
