-- Missing dollars priced at the month's page rate (first row per currency).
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
conv AS (
    SELECT t.id, t.amount_usd, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent) AS converted
    FROM transactions t
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN deduped r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
)
SELECT id, coalesce(amount_usd * 0.01, converted) AS amount_usd, amount_usd IS NULL AND converted IS NOT NULL AS imputed
FROM conv
