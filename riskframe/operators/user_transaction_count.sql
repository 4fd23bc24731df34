-- Payments with an amount, per account.
SELECT user_id, count(amount) AS transaction_count FROM transactions GROUP BY user_id
