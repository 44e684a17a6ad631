WITH buyers AS (
    SELECT user_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(*) AS order_count, sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM buyers
