-- Lifetime value by signup cohort, in Spark SQL. Copy this file as a starting point for your own queries.
-- Each child table is reduced to its parent's key before the join, so payments never multiply revenue.
WITH per_order AS (
    SELECT order_id, count(*) AS attempts, count_if(status = 'succeeded') AS successes
    FROM payments
    GROUP BY order_id
),
per_buyer AS (
    SELECT user_id,
           sum(total_amount) AS revenue,
           double(sum(total_amount)) / count(*) AS order_value,
           sum(coalesce(successes, 0)) / sum(coalesce(attempts, 1)) AS success_share,
           try_divide(count(*), count(DISTINCT trunc(order_date, 'month'))) AS orders_per_month
    FROM orders LEFT JOIN per_order USING (order_id)
    GROUP BY user_id
)
SELECT date_format(signup_date, 'yyyy-MM') AS cohort_month,
       count(*) AS customers,
       zeroifnull(sum(revenue))::decimal(28, 2) AS total_revenue,
       double(round(avg(zeroifnull(order_value))::decimal(36, 8), 2)) AS avg_order_value,
       double(round(avg(success_share)::decimal(36, 8), 3)) AS successful_payment_ratio,
       double(round(avg(zeroifnull(orders_per_month))::decimal(36, 8), 2)) AS order_frequency
FROM users LEFT JOIN per_buyer USING (user_id)
GROUP BY ALL
ORDER BY cohort_month;
