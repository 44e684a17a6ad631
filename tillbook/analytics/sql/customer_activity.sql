-- with: stored_rows, customer_values
SELECT user_id, first_name || ' ' || last_name AS customer_name, cohort_month, order_count,
       revenue::DECIMAL(28, 2) AS total_revenue, order_value AS avg_order_value
FROM customer_values
