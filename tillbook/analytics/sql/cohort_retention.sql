WITH members AS (
    SELECT *, strftime(signup_date, '%Y-%m') AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_users
)
SELECT cohort_month, date_diff('month', date_trunc('month', signup_date), order_date)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT user_id) AS active_customers, active_customers / cohort_size AS retention_rate
FROM members JOIN shop_orders USING (user_id)
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
