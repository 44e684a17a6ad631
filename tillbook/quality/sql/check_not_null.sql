-- with: delivered_cells
SELECT table_name, column_name, count(*) AS n_rows
FROM delivered_cells
WHERE value IS NULL AND NOT column_name = rtrim(table_name, 's') || '_id'
GROUP BY ALL
