-- The account's label on each payment; NULL for an unknown account.
SELECT t.id, t.user_id, u.is_fraudster
FROM transactions t LEFT JOIN (SELECT DISTINCT id, is_fraudster FROM users) u ON u.id = t.user_id
