-- Accounts that either source calls a fraudster, with their payments and dollars.
WITH rates AS (
    SELECT currency, rate_month, min(usd_per_unit) AS usd_per_unit
    FROM fx_rates GROUP BY currency, rate_month
    HAVING min(usd_per_unit) = max(usd_per_unit)
), spellings AS (
    SELECT id AS spelling FROM users UNION SELECT user_id FROM fraudsters UNION SELECT user_id FROM transactions
), accounts AS (
    SELECT spelling, CASE
        WHEN regexp_full_match(spelling, '\{?[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\}?|\{?[0-9a-fA-F]{32}\}?')
        THEN CAST(CAST(regexp_replace(spelling, '[{}]', '', 'g') AS UUID) AS VARCHAR) ELSE spelling END AS user_id
    FROM spellings
), paid AS (
    SELECT a.user_id, count(*) AS payments, count(*) FILTER (t.user_id <> a.user_id) AS odd_payments,
           sum(coalesce(t.amount_usd * 0.01, t.amount * r.usd_per_unit * pow(10.0, -cd.exponent))) AS usd
    FROM transactions t JOIN accounts a ON a.spelling = t.user_id
    LEFT JOIN currency_details cd ON cd.ccy = t.currency
    LEFT JOIN rates r ON r.currency = t.currency AND r.rate_month = CAST(date_trunc('month', t.created_date) AS DATE)
    GROUP BY a.user_id
), labels AS (
    SELECT a.user_id, coalesce(bool_or(u.is_fraudster), false) AS labelled
    FROM users u JOIN accounts a ON a.spelling = u.id GROUP BY a.user_id
), listed AS (
    SELECT DISTINCT a.user_id FROM fraudsters f JOIN accounts a ON a.spelling = f.user_id
)
SELECT user_id, l.labelled, f.user_id IS NOT NULL AS listed, coalesce(p.payments, 0) AS payments,
       coalesce(p.odd_payments, 0) AS odd_payments, coalesce(p.usd, 0) AS total_amount_usd
FROM labels l FULL JOIN listed f USING (user_id) LEFT JOIN paid p USING (user_id)
WHERE l.labelled OR f.user_id IS NOT NULL
