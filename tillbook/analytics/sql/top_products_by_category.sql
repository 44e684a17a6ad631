WITH ranked AS (
    SELECT date_trunc('month', order_date) AS month, category, product_id, sum(line_total)::DECIMAL(28, 2) AS revenue,
           (row_number() OVER (PARTITION BY month, category ORDER BY revenue DESC, product_id))::INTEGER AS rank_no
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY month, category, product_id
)
SELECT strftime(now.month, '%Y-%m') AS order_month, now.category, now.rank_no, now.product_id, now.revenue,
       before.rank_no AS previous_rank_no
FROM ranked now
LEFT JOIN ranked before ON before.product_id = now.product_id AND before.month + INTERVAL 1 MONTH = now.month
WHERE now.rank_no <= 5
