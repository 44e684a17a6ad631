-- with: stored_rows, customer_values
SELECT user_id, months AS active_months, if(months = 0, 0, order_count / months) AS monthly_frequency
FROM customer_values
