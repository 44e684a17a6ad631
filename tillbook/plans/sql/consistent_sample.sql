WITH users AS (FROM shop_users WHERE ('0x' || sha1(user_id)[:8])::BIGINT % 10 = 0),
orders AS (FROM shop_orders SEMI JOIN users USING (user_id)),
order_items AS (FROM shop_order_items SEMI JOIN orders USING (order_id)),
payments AS (FROM shop_payments SEMI JOIN orders USING (order_id)),
products AS (FROM shop_products SEMI JOIN order_items USING (product_id))
SELECT 'users' AS table_name, user_id AS row_key FROM users
UNION ALL SELECT 'products', product_id FROM products
UNION ALL SELECT 'orders', order_id FROM orders
UNION ALL SELECT 'order_items', order_item_id FROM order_items
UNION ALL SELECT 'payments', payment_id FROM payments
