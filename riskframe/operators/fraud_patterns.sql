WITH rows AS (
  SELECT DISTINCT user_id, currency, state, merchant_category, merchant_country, entry_method, type, source,
         user_id IN (SELECT user_id FROM fraudsters WHERE user_id IS NOT NULL) AS listed
  FROM transactions WHERE user_id IS NOT NULL
),
totals AS (
  SELECT count(DISTINCT user_id) FILTER (listed) AS bad, count(DISTINCT user_id) FILTER (NOT listed) AS good FROM rows
),
masks AS (SELECT m::INT AS m FROM range(1, 128) AS t(m) WHERE bit_count(m::INT) <= 3),
matches AS (
  SELECT DISTINCT user_id, listed, m,
         CASE WHEN m & 1 > 0 THEN currency END AS currency, CASE WHEN m & 2 > 0 THEN state END AS state,
         CASE WHEN m & 4 > 0 THEN merchant_category END AS merchant_category,
         CASE WHEN m & 8 > 0 THEN merchant_country END AS merchant_country,
         CASE WHEN m & 16 > 0 THEN entry_method END AS entry_method,
         CASE WHEN m & 32 > 0 THEN type END AS type, CASE WHEN m & 64 > 0 THEN source END AS source
  FROM rows, masks
  WHERE (m & 1 = 0 OR currency IS NOT NULL) AND (m & 2 = 0 OR state IS NOT NULL)
    AND (m & 4 = 0 OR merchant_category IS NOT NULL) AND (m & 8 = 0 OR merchant_country IS NOT NULL)
    AND (m & 16 = 0 OR entry_method IS NOT NULL) AND (m & 32 = 0 OR type IS NOT NULL) AND (m & 64 = 0 OR source IS NOT NULL)
),
counted AS (
  SELECT currency, state, merchant_category, merchant_country, entry_method, type, source,
         count(*) FILTER (listed) AS fraudsters, count(*) FILTER (NOT listed) AS others
  FROM matches GROUP BY ALL
)
SELECT counted.*, CASE WHEN others > 0 THEN (fraudsters / bad) / (others / good) END AS lift
FROM counted, totals
WHERE fraudsters > 0 AND fraudsters * 10 >= bad AND fraudsters * good >= 2 * others * bad
