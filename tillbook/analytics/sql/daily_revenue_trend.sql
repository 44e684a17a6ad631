WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM shop_orders
)
SELECT day AS order_date,
       count(*) FILTER (o.order_date = day) AS order_count,
       coalesce(sum(total_amount) FILTER (o.order_date = day), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(total_amount) FILTER (o.order_date >= day - 6), 0)::DECIMAL(28, 2) AS revenue_7d,
       count(DISTINCT user_id) AS buyers_28d
FROM calendar LEFT JOIN shop_orders o ON o.order_date BETWEEN day - 27 AND day
GROUP BY day
