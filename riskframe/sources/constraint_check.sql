-- Violations per table, column and declared rule, zero counts included.
SELECT 'transactions' AS table_name, 'currency' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE currency IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'currency', 'max_length', count(*) FILTER (WHERE length(currency) > 3) FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE amount IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'state' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE state IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'state', 'max_length', count(*) FILTER (WHERE length(state) > 25) FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'created_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE created_date IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'merchant_category', 'max_length', count(*) FILTER (WHERE length(merchant_category) > 100) FROM transactions
UNION ALL
SELECT 'transactions', 'merchant_country', 'max_length', count(*) FILTER (WHERE length(merchant_country) > 3) FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'entry_method' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE entry_method IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'entry_method', 'max_length', count(*) FILTER (WHERE length(entry_method) > 4) FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'user_id', 'uuid', count(*) FILTER (WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '^(\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}))$')) FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE type IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'type', 'max_length', count(*) FILTER (WHERE length(type) > 20) FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'source' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE source IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'source', 'max_length', count(*) FILTER (WHERE length(source) > 20) FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'id', 'uuid', count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^(\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}))$')) FROM transactions
UNION ALL
SELECT 'transactions', 'id', 'unique', coalesce(sum(c), 0) FROM (SELECT id AS k, count(*) AS c FROM transactions WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'users' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM users
UNION ALL
SELECT 'users', 'id', 'uuid', count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^(\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}))$')) FROM users
UNION ALL
SELECT 'users' AS table_name, 'has_email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE has_email IS NULL) AS violations FROM users
UNION ALL
SELECT 'users', 'phone_country', 'max_length', count(*) FILTER (WHERE length(phone_country) > 300) FROM users
UNION ALL
SELECT 'users' AS table_name, 'is_fraudster' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_fraudster IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE created_date IS NULL) AS violations FROM users
UNION ALL
SELECT 'users' AS table_name, 'state' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE state IS NULL) AS violations FROM users
UNION ALL
SELECT 'users', 'state', 'max_length', count(*) FILTER (WHERE length(state) > 25) FROM users
UNION ALL
SELECT 'users', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 2) FROM users
UNION ALL
SELECT 'users', 'kyc', 'max_length', count(*) FILTER (WHERE length(kyc) > 20) FROM users
UNION ALL
SELECT 'users', 'id', 'unique', coalesce(sum(c), 0) FROM (SELECT id AS k, count(*) AS c FROM users WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'fraudsters' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM fraudsters
UNION ALL
SELECT 'fraudsters', 'user_id', 'uuid', count(*) FILTER (WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '^(\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}))$')) FROM fraudsters
UNION ALL
SELECT 'fraudsters', 'user_id', 'unique', coalesce(sum(c), 0) FROM (SELECT user_id AS k, count(*) AS c FROM fraudsters WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'currency_details' AS table_name, 'ccy' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ccy IS NULL) AS violations FROM currency_details
UNION ALL
SELECT 'currency_details', 'ccy', 'max_length', count(*) FILTER (WHERE length(ccy) > 10) FROM currency_details
UNION ALL
SELECT 'currency_details' AS table_name, 'is_crypto' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_crypto IS NULL) AS violations FROM currency_details
UNION ALL
SELECT 'currency_details', 'ccy', 'unique', coalesce(sum(c), 0) FROM (SELECT ccy AS k, count(*) AS c FROM currency_details WHERE ccy IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'countries', 'code', 'max_length', count(*) FILTER (WHERE length(code) > 2) FROM countries
UNION ALL
SELECT 'countries', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 80) FROM countries
UNION ALL
SELECT 'countries', 'code3', 'max_length', count(*) FILTER (WHERE length(code3) > 3) FROM countries
UNION ALL
SELECT 'countries', 'code', 'join_key', coalesce(sum(c), 0) FROM (SELECT code AS k, count(*) AS c FROM countries WHERE code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'countries', 'code3', 'join_key', coalesce(sum(c), 0) FROM (SELECT upper(code3) AS k, count(*) AS c FROM countries WHERE code3 IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
