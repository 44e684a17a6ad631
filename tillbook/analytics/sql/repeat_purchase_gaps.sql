WITH gaps AS (
    SELECT user_id, strftime(signup_date, '%Y-%m') AS cohort_month,
           order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
    FROM shop_orders JOIN shop_users USING (user_id)
    WHERE order_date IS NOT NULL
)
SELECT cohort_month, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gap_count, avg(gap) AS mean_gap_days, median(gap)::DOUBLE AS median_gap_days
FROM gaps
GROUP BY ALL
