-- amount * month-start rate * 10^-exponent, NULL when any part is missing.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month
    HAVING min(usd_per_unit) = max(usd_per_unit)
)
SELECT t.id, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent) AS converted_usd
FROM transactions t
LEFT JOIN currency_details cd ON cd.ccy = t.currency
LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
