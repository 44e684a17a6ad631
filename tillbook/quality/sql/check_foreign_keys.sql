-- with: delivered_cells
SELECT table_name, column_name, value AS key_value, count(*) AS n_rows
FROM delivered_cells child
WHERE column_name IN ('user_id', 'order_id', 'product_id') AND value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM delivered_cells parent
    WHERE parent.table_name = replace(child.column_name, '_id', 's')
      AND parent.column_name = child.column_name AND parent.value = child.value)
GROUP BY ALL
