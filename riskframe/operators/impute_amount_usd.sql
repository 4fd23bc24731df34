-- Recorded cents in dollars, else the amount priced at the month-start rate.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month
    HAVING min(usd_per_unit) = max(usd_per_unit)
), conv AS (
    SELECT t.id, t.amount_usd, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent) AS converted
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
)
SELECT id, coalesce(amount_usd * 0.01, converted) AS amount_usd,
       amount_usd IS NULL AND converted IS NOT NULL AS imputed
FROM conv
