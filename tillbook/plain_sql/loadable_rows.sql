-- The rows of a delivery that a load with quarantine takes.
users AS (SELECT * FROM newest_users QUALIFY record_no = min(record_no) OVER (PARTITION BY email)),
products AS (SELECT * FROM newest_products),
orders AS (SELECT * FROM newest_orders SEMI JOIN users USING (user_id)),
order_items AS (
    SELECT * FROM newest_order_items SEMI JOIN orders USING (order_id) SEMI JOIN products USING (product_id)
),
payments AS (SELECT * FROM newest_payments SEMI JOIN orders USING (order_id))
