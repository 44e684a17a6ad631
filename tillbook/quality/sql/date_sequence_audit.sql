SELECT 'order_before_signup' AS finding, order_id AS row_key, user_id, (signup_date - order_date)::INTEGER AS gap_days
FROM shop_orders JOIN shop_users USING (user_id) WHERE order_date < signup_date
UNION ALL
SELECT 'payment_before_order', payment_id, user_id, (order_date - payment_date)::INTEGER
FROM shop_payments JOIN shop_orders USING (order_id) WHERE payment_date < order_date
UNION ALL
SELECT 'payment_late', payment_id, user_id, (payment_date - order_date)::INTEGER
FROM shop_payments JOIN shop_orders USING (order_id) WHERE payment_date - order_date > 5
