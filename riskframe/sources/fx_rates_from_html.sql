-- Well-formed rate rows of each stored page, numbered by position.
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
