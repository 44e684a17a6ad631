-- with: stored_rows, customer_values
SELECT section, item_no::INTEGER AS item_no, item, detail, n, amount::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'table_row_counts', 1, 'users', NULL, count(*), NULL FROM shop_users
    UNION ALL SELECT 'table_row_counts', 2, 'products', NULL, count(*), NULL FROM shop_products
    UNION ALL SELECT 'table_row_counts', 3, 'orders', NULL, count(*), NULL FROM shop_orders
    UNION ALL SELECT 'table_row_counts', 4, 'order_items', NULL, count(*), NULL FROM shop_order_items
    UNION ALL SELECT 'table_row_counts', 5, 'payments', NULL, count(*), NULL FROM shop_payments
    UNION ALL
    SELECT 'validations', 1, 'orders_without_items', if(count(*) = 0, 'pass', 'fail'), count(*), NULL
    FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
    UNION ALL
    SELECT 'validations', 2, 'payment_mismatches', if(count(*) = 0, 'pass', 'warn'), count(*), NULL
    FROM shop_orders o
    WHERE abs((SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.order_id = o.order_id) - total_amount) > 0.01
    UNION ALL
    SELECT 'top_products', row_number() OVER (ORDER BY sum(line_total) DESC, product_id) AS place,
           product_id, name, NULL, sum(line_total)
    FROM shop_products JOIN shop_order_items USING (product_id) GROUP BY product_id, name QUALIFY place <= 5
    UNION ALL
    SELECT 'high_value_customers', row_number() OVER (ORDER BY revenue DESC, user_id) AS place,
           user_id, segment, NULL, revenue
    FROM customer_values QUALIFY place <= 5
    UNION ALL
    SELECT 'anomalies', row_number() OVER (ORDER BY amount DESC, payment_id) AS place, order_id, status, NULL, amount
    FROM shop_payments SEMI JOIN shop_orders USING (order_id) WHERE status <> 'succeeded' QUALIFY place <= 5
    UNION ALL
    SELECT 'cohort_insights', row_number() OVER (ORDER BY cohort_month NULLS FIRST),
           cohort_month, NULL, customers, total_revenue
    FROM cohort_values
) entries(section, item_no, item, detail, n, amount)
