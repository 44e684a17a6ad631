-- The figures of every row of users, and their means per signup cohort.
customer_values AS (
    SELECT u.*,
           strftime(signup_date, '%Y-%m') AS cohort_month,
           (SELECT count(*) FROM orders o WHERE o.user_id = u.user_id) AS order_count,
           (SELECT coalesce(sum(total_amount), 0) FROM orders o WHERE o.user_id = u.user_id) AS revenue,
           (SELECT coalesce(avg(total_amount), 0) FROM orders o WHERE o.user_id = u.user_id) AS order_value,
           (SELECT count(DISTINCT strftime(order_date, '%Y-%m')) FROM orders o WHERE o.user_id = u.user_id) AS months,
           (SELECT avg(CASE WHEN p.status = 'succeeded' THEN 1 ELSE 0 END)
            FROM orders o LEFT JOIN payments p USING (order_id) WHERE o.user_id = u.user_id) AS success
    FROM users u
),
cohort_values AS (
    SELECT cohort_month,
           count(*) AS customers,
           sum(revenue)::DECIMAL(28, 2) AS total_revenue,
           round(avg(order_value)::DECIMAL(36, 8), 2)::DOUBLE AS avg_order_value,
           round(avg(success)::DECIMAL(36, 8), 3)::DOUBLE AS successful_payment_ratio,
           round(avg(if(months = 0, 0, order_count / months))::DECIMAL(36, 8), 2)::DOUBLE AS order_frequency
    FROM customer_values
    GROUP BY ALL
)
