-- with: stored_rows, customer_values
SELECT cohort_month, customers, total_revenue AS cohort_revenue FROM cohort_values
