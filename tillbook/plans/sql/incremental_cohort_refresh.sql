-- with: delivered_cells, well_formed_records
WITH users AS (FROM newest_users UNION ALL BY NAME FROM shop_users ANTI JOIN newest_users USING (user_id)),
orders AS (FROM newest_orders UNION ALL BY NAME FROM shop_orders ANTI JOIN newest_orders USING (order_id)),
both_states AS (
    SELECT true AS after, user_id, signup_date, total_amount FROM users LEFT JOIN orders USING (user_id)
    UNION ALL
    SELECT false, user_id, signup_date, total_amount FROM shop_users LEFT JOIN shop_orders USING (user_id)
)
SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
       count(DISTINCT user_id) FILTER (after) AS customers,
       coalesce(sum(total_amount) FILTER (after), 0)::DECIMAL(28, 2) AS cohort_revenue,
       customers - count(DISTINCT user_id) FILTER (NOT after) AS customers_change,
       (cohort_revenue - coalesce(sum(total_amount) FILTER (NOT after), 0))::DECIMAL(28, 2) AS revenue_change
FROM both_states
GROUP BY cohort_month
