-- with: delivered_cells
SELECT table_name, column_name, value AS bad_value, count(*) AS n_rows
FROM delivered_cells
WHERE value IS NOT NULL AND NOT usable AND column_name <> 'is_active'
GROUP BY ALL
