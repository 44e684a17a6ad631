WITH spending AS (
    SELECT user_id, strftime(signup_date, '%Y-%m') AS cohort_month, total_amount,
           greatest(date_diff('month', date_trunc('month', signup_date), order_date), 0) AS month_offset
    FROM shop_users LEFT JOIN (SELECT * FROM shop_orders WHERE order_date IS NOT NULL) USING (user_id)
    WHERE signup_date IS NOT NULL
),
grid AS (
    SELECT cohort_month, size, unnest(range(last_offset + 1)) AS month_offset
    FROM (SELECT cohort_month, count(DISTINCT user_id) AS size, max(month_offset) AS last_offset
          FROM spending GROUP BY ALL)
)
SELECT cohort_month, g.month_offset::INTEGER AS month_offset,
       coalesce(sum(total_amount) FILTER (s.month_offset = g.month_offset), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(total_amount) FILTER (s.month_offset <= g.month_offset), 0)::DECIMAL(28, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / size AS value_per_customer
FROM grid g JOIN spending s USING (cohort_month)
GROUP BY cohort_month, g.month_offset, size
