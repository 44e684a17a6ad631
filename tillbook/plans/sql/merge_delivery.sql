-- with: delivered_cells, well_formed_records
WITH taken_users AS (
    SELECT * EXCLUDE (record_no, received_at) FROM newest_users n
    WHERE NOT EXISTS (FROM shop_users s WHERE s.email = n.email AND s.user_id <> n.user_id)
      AND NOT EXISTS (FROM newest_users s WHERE s.email = n.email AND s.user_id <> n.user_id)
),
merged_users AS (
    FROM taken_users UNION ALL FROM shop_users ANTI JOIN taken_users USING (user_id)
),
taken_products AS (
    SELECT * EXCLUDE (record_no, received_at) FROM newest_products n
),
merged_products AS (
    FROM taken_products UNION ALL FROM shop_products ANTI JOIN taken_products USING (product_id)
),
taken_orders AS (
    SELECT * EXCLUDE (record_no, received_at) FROM newest_orders n SEMI JOIN merged_users USING (user_id)
),
merged_orders AS (
    FROM taken_orders UNION ALL FROM shop_orders ANTI JOIN taken_orders USING (order_id)
),
taken_order_items AS (
    SELECT * EXCLUDE (record_no, received_at) FROM newest_order_items n
    SEMI JOIN merged_orders USING (order_id) SEMI JOIN merged_products USING (product_id)
),
merged_order_items AS (
    FROM taken_order_items UNION ALL FROM shop_order_items ANTI JOIN taken_order_items USING (order_item_id)
),
taken_payments AS (
    SELECT * EXCLUDE (record_no, received_at) FROM newest_payments n SEMI JOIN merged_orders USING (order_id)
),
merged_payments AS (
    FROM taken_payments UNION ALL FROM shop_payments ANTI JOIN taken_payments USING (payment_id)
)
SELECT table_name, rows_after - rows_before AS inserted, taken - same - inserted AS updated, same AS unchanged,
       candidates - taken AS refused, rows_after, coalesce(total, 0)::DECIMAL(28, 2) AS sum_after
FROM (
    SELECT 'users', count(*), sum(loyalty_score)::DECIMAL(28, 2), (SELECT count(*) FROM shop_users),
           (SELECT count(*) FROM newest_users), (SELECT count(*) FROM taken_users),
           (SELECT count(*) FROM (FROM taken_users INTERSECT FROM shop_users))
    FROM merged_users
    UNION ALL
    SELECT 'products', count(*), sum(price)::DECIMAL(28, 2), (SELECT count(*) FROM shop_products),
           (SELECT count(*) FROM newest_products), (SELECT count(*) FROM taken_products),
           (SELECT count(*) FROM (FROM taken_products INTERSECT FROM shop_products))
    FROM merged_products
    UNION ALL
    SELECT 'orders', count(*), sum(total_amount)::DECIMAL(28, 2), (SELECT count(*) FROM shop_orders),
           (SELECT count(*) FROM newest_orders), (SELECT count(*) FROM taken_orders),
           (SELECT count(*) FROM (FROM taken_orders INTERSECT FROM shop_orders))
    FROM merged_orders
    UNION ALL
    SELECT 'order_items', count(*), sum(line_total)::DECIMAL(28, 2), (SELECT count(*) FROM shop_order_items),
           (SELECT count(*) FROM newest_order_items), (SELECT count(*) FROM taken_order_items),
           (SELECT count(*) FROM (FROM taken_order_items INTERSECT FROM shop_order_items))
    FROM merged_order_items
    UNION ALL
    SELECT 'payments', count(*), sum(amount)::DECIMAL(28, 2), (SELECT count(*) FROM shop_payments),
           (SELECT count(*) FROM newest_payments), (SELECT count(*) FROM taken_payments),
           (SELECT count(*) FROM (FROM taken_payments INTERSECT FROM shop_payments))
    FROM merged_payments
) counts(table_name, rows_after, total, rows_before, candidates, taken, same)
