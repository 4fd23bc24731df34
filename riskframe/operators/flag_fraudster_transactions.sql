-- True exactly when the paying account is on the fraudster list.
SELECT t.id, t.user_id, t.user_id IN (SELECT user_id FROM fraudsters WHERE user_id IS NOT NULL) AS is_fraudster
FROM transactions t
