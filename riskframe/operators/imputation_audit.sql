-- Error and coverage of converted amounts for each rate source and currency.
WITH page_rows AS (
    WITH rows AS (
        SELECT rate_month, unnest(regexp_extract_all(html,
            '<tr><td><a href=''([^\n]*?)''>([^\n]*?)</a></td><td>([^\n]*?)</td><td class="historicalRateTable-rateHeader">([^\n]*?)</td><td class="historicalRateTable-rateHeader">([0-9.]+?)</td></tr>', 0)) AS r,
            generate_subscripts(regexp_extract_all(html,
            '<tr><td><a href=''([^\n]*?)''>([^\n]*?)</a></td><td>([^\n]*?)</td><td class="historicalRateTable-rateHeader">([^\n]*?)</td><td class="historicalRateTable-rateHeader">([0-9.]+?)</td></tr>', 0), 1) AS position
        FROM rate_pages
    ), p AS (
        SELECT rate_month, position, regexp_extract(r,
            '<tr><td><a href=''([^\n]*?)''>([^\n]*?)</a></td><td>([^\n]*?)</td><td class="historicalRateTable-rateHeader">([^\n]*?)</td><td class="historicalRateTable-rateHeader">([0-9.]+?)</td></tr>',
            ['u', 'code', 'name', 'units', 'rate']) AS g
        FROM rows
    )
    SELECT rate_month, CAST(position AS INTEGER) AS position, g.code AS currency, g.name AS currency_name,
           TRY_CAST(g.units AS DOUBLE) AS units_per_usd, TRY_CAST(g.rate AS DOUBLE) AS usd_per_unit
    FROM p
),
deduped AS (
    SELECT rate_month, currency, arg_min(usd_per_unit, position) AS usd_per_unit
    FROM page_rows GROUP BY rate_month, currency
),
rates AS (
    SELECT 'rate_pages' AS rate_source, rate_month, currency, usd_per_unit FROM deduped
    UNION ALL
    SELECT 'fx_rates', rate_month, currency, min(usd_per_unit) FROM fx_rates
    GROUP BY rate_month, currency HAVING min(usd_per_unit) = max(usd_per_unit)
),
conv AS (
    SELECT s.rate_source, t.currency, t.amount_usd, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent) AS converted
    FROM transactions t CROSS JOIN (VALUES ('fx_rates'), ('rate_pages')) s(rate_source)
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN rates r ON r.rate_source = s.rate_source AND r.currency = t.currency
        AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
),
judged AS (
    SELECT *, CASE WHEN amount_usd > 0 AND isfinite(amount_usd) THEN abs(converted / (amount_usd * 0.01) - 1) END AS error
    FROM conv
)
SELECT rate_source, currency, count(amount_usd) AS recorded, count(*) FILTER (amount_usd IS NULL) AS missing,
       count(converted) FILTER (amount_usd IS NULL) AS filled, count(error) AS compared,
       round(quantile_cont(error, 0.5), 9) AS median_error, round(quantile_cont(error, 0.99), 9) AS p99_error
FROM judged GROUP BY rate_source, currency
