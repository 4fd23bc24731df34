-- Microseconds since the account's previous payment in (created_date, id) order.
SELECT id, user_id, created_date,
       abs(date_diff('microsecond',
           lag(created_date) OVER (PARTITION BY user_id ORDER BY created_date, id), created_date)) AS gap_microseconds
FROM transactions
