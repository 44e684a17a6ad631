SELECT country, category, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(28, 2) AS revenue,
       sum(if(order_id IN (SELECT order_id FROM shop_payments WHERE status = 'succeeded'), line_total, 0))
           ::DECIMAL(28, 2) AS paid_revenue
FROM shop_order_items
JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id) JOIN shop_users USING (user_id)
GROUP BY country, category
