-- Monthly fiat rate, else the month-start crypto price, for missing dollars.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month HAVING min(usd_per_unit) = max(usd_per_unit)
), crypto AS (
    SELECT currency, rate_month, min(p) AS usd_per_unit FROM (
        SELECT rate_month, currency,
               CASE WHEN json_valid(payload)
                    THEN TRY_CAST(json_extract_string(payload, '$."' || currency || '".USD') AS DOUBLE) END AS p
        FROM crypto_payloads
    ) WHERE p IS NOT NULL GROUP BY currency, rate_month HAVING min(p) = max(p)
)
SELECT t.id, coalesce(t.amount_usd * 0.01,
                      t.amount * coalesce(r.usd_per_unit, c.usd_per_unit) * pow(10.0, -cd.exponent)) AS amount_usd
FROM transactions t
LEFT JOIN currency_details cd ON cd.ccy = t.currency
LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
LEFT JOIN crypto c ON c.currency = t.currency AND c.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
