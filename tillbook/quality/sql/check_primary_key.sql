-- with: delivered_cells
SELECT table_name, value AS key_value, count(*) AS n_rows, count(DISTINCT record_no) AS n_records
FROM delivered_cells
WHERE column_name = rtrim(table_name, 's') || '_id'
GROUP BY table_name, value
HAVING count(*) > 1 OR value IS NULL
