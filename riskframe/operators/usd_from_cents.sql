-- Recorded US cents in dollars; nothing imputed.
SELECT id, created_date, amount_usd * 0.01 AS amount_usd_dollars FROM transactions
