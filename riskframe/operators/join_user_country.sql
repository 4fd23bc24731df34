-- Distinct accounts inner-joined to their country name by exact code.
SELECT u.*, c.name AS country_name
FROM (SELECT DISTINCT * FROM users) u JOIN countries c ON c.code = u.country
