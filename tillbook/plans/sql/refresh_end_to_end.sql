-- with: delivered_cells, well_formed_records, loadable_rows, customer_values
SELECT * FROM cohort_values
