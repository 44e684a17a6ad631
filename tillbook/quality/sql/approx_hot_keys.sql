WITH used AS (
    SELECT 'orders.user_id' AS foreign_key, user_id AS key_value FROM shop_orders
    UNION ALL SELECT 'order_items.order_id', order_id FROM shop_order_items
    UNION ALL SELECT 'order_items.product_id', product_id FROM shop_order_items
    UNION ALL SELECT 'payments.order_id', order_id FROM shop_payments
)
SELECT foreign_key, key_value,
       (sum(count(*)) OVER (PARTITION BY foreign_key))::BIGINT AS table_rows,
       count(*) AS rows_estimate
FROM used
GROUP BY foreign_key, key_value
QUALIFY 200 * rows_estimate >= table_rows
