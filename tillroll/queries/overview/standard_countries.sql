-- Each user's country under its English name.
SELECT
    id AS user_id,
    CASE country WHEN 'Brasil' THEN 'Brazil' WHEN 'Deutschland' THEN 'Germany' ELSE country END AS country
FROM users
