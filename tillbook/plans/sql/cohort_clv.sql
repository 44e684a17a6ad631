-- with: stored_rows, customer_values
SELECT * FROM cohort_values
