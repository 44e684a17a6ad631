WITH gone_users AS (
    SELECT user_id FROM shop_users
    WHERE user_id IN (SELECT target_key FROM delete_requests WHERE target_table = 'users')
),
named_orders AS (SELECT target_key FROM delete_requests WHERE target_table = 'orders'),
gone_orders AS (
    SELECT order_id, if(order_id IN (FROM named_orders), 'requested', 'cascade') AS cause
    FROM shop_orders WHERE order_id IN (FROM named_orders) OR user_id IN (FROM gone_users)
)
SELECT 'users' AS table_name, user_id AS row_key, 'requested' AS cause FROM gone_users
UNION ALL SELECT 'orders', order_id, cause FROM gone_orders
UNION ALL SELECT 'order_items', order_item_id, 'cascade' FROM shop_order_items JOIN gone_orders USING (order_id)
UNION ALL SELECT 'payments', payment_id, 'cascade' FROM shop_payments JOIN gone_orders USING (order_id)
