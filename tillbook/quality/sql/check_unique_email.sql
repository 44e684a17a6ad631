SELECT email, count(*) AS n_rows, count(DISTINCT user_id) FILTER (user_id <> '') AS n_users
FROM raw_users
WHERE email <> ''
GROUP BY email
HAVING count(*) > 1
