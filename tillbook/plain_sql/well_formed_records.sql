-- The distinct well-formed records of each table, typed (good_*), and the newest of each key (newest_*).
good_records AS (
    SELECT table_name, record_no FROM delivered_cells GROUP BY ALL HAVING bool_and(usable)
),
good_users AS (
    SELECT DISTINCT * REPLACE (
        timezone('UTC', received_at) AS received_at,
        try_cast(signup_date AS DATE) AS signup_date,
        try_cast(is_active AS BOOLEAN) AS is_active,
        try_cast(loyalty_score AS BIGINT) AS loyalty_score)
    FROM raw_users WHERE record_no IN (SELECT record_no FROM good_records WHERE table_name = 'users')
),
good_products AS (
    SELECT DISTINCT * REPLACE (
        timezone('UTC', received_at) AS received_at,
        try_cast(price AS DECIMAL(18, 2)) AS price,
        try_cast(inventory_count AS BIGINT) AS inventory_count,
        try_cast(is_active AS BOOLEAN) AS is_active)
    FROM raw_products WHERE record_no IN (SELECT record_no FROM good_records WHERE table_name = 'products')
),
good_orders AS (
    SELECT DISTINCT * REPLACE (
        timezone('UTC', received_at) AS received_at,
        try_cast(order_date AS DATE) AS order_date,
        try_cast(discount_amount AS DECIMAL(18, 2)) AS discount_amount,
        try_cast(total_amount AS DECIMAL(18, 2)) AS total_amount)
    FROM raw_orders WHERE record_no IN (SELECT record_no FROM good_records WHERE table_name = 'orders')
),
good_order_items AS (
    SELECT DISTINCT * REPLACE (
        timezone('UTC', received_at) AS received_at,
        try_cast(quantity AS BIGINT) AS quantity,
        try_cast(unit_price AS DECIMAL(18, 2)) AS unit_price,
        try_cast(line_total AS DECIMAL(18, 2)) AS line_total)
    FROM raw_order_items WHERE record_no IN (SELECT record_no FROM good_records WHERE table_name = 'order_items')
),
good_payments AS (
    SELECT DISTINCT * REPLACE (
        timezone('UTC', received_at) AS received_at,
        try_cast(payment_date AS DATE) AS payment_date,
        try_cast(amount AS DECIMAL(18, 2)) AS amount)
    FROM raw_payments WHERE record_no IN (SELECT record_no FROM good_records WHERE table_name = 'payments')
),
newest_users AS (
    SELECT * FROM good_users QUALIFY record_no = max(record_no) OVER (PARTITION BY user_id)
),
newest_products AS (
    SELECT * FROM good_products QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id)
),
newest_orders AS (
    SELECT * FROM good_orders QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id)
),
newest_order_items AS (
    SELECT * FROM good_order_items QUALIFY record_no = max(record_no) OVER (PARTITION BY order_item_id)
),
newest_payments AS (
    SELECT * FROM good_payments QUALIFY record_no = max(record_no) OVER (PARTITION BY payment_id)
)
