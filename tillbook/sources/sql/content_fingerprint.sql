WITH texts AS (
    SELECT 'users' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM shop_users
    UNION ALL SELECT 'products', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM shop_products
    UNION ALL SELECT 'orders', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM shop_orders
    UNION ALL SELECT 'order_items', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM shop_order_items
    UNION ALL SELECT 'payments', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM shop_payments
),
hashes AS (
    SELECT table_name,
           ('0x' || sha1(array_to_string([coalesce(strlen(f) || ':' || f, 'N') FOR f IN fields], ''))[:15])::BIGINT AS h
    FROM texts
)
SELECT table_name, count(h) AS row_count, sha1(count(h) || ':' || coalesce(sum(h), 0)) AS fingerprint
FROM (SELECT unnest(['users', 'products', 'orders', 'order_items', 'payments']) AS table_name)
LEFT JOIN hashes USING (table_name)
GROUP BY ALL
