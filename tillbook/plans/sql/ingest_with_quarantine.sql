-- with: delivered_cells, well_formed_records, loadable_rows
WITH newest AS (
    SELECT 'users' AS table_name, record_no FROM newest_users
    UNION ALL SELECT 'products', record_no FROM newest_products
    UNION ALL SELECT 'orders', record_no FROM newest_orders
    UNION ALL SELECT 'order_items', record_no FROM newest_order_items
    UNION ALL SELECT 'payments', record_no FROM newest_payments
),
loaded AS (
    SELECT 'users' AS table_name, record_no FROM users
    UNION ALL SELECT 'products', record_no FROM products
    UNION ALL SELECT 'orders', record_no FROM orders
    UNION ALL SELECT 'order_items', record_no FROM order_items
    UNION ALL SELECT 'payments', record_no FROM payments
)
SELECT DISTINCT table_name, record_no, value AS row_key,
       CASE WHEN good_records.record_no IS NULL THEN 'malformed'
            WHEN newest.record_no IS NULL THEN 'superseded'
            WHEN loaded.record_no IS NOT NULL THEN 'loaded'
            WHEN table_name = 'users' THEN 'email_taken'
            ELSE 'orphan' END AS outcome
FROM delivered_cells
LEFT JOIN good_records USING (table_name, record_no)
LEFT JOIN newest USING (table_name, record_no)
LEFT JOIN loaded USING (table_name, record_no)
WHERE column_name = rtrim(table_name, 's') || '_id'
