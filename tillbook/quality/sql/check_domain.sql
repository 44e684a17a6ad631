SELECT table_name, is_active AS bad_value, count(*) AS n_rows
FROM (SELECT 'users' AS table_name, is_active FROM raw_users UNION ALL SELECT 'products', is_active FROM raw_products)
WHERE is_active NOT IN ('true', 'false', '')
GROUP BY ALL
