-- with: delivered_cells
SELECT table_name,
       CASE WHEN column_name = rtrim(table_name, 's') || '_id' THEN 'primary_key'
            WHEN value IS NULL THEN 'not_null'
            WHEN column_name = 'email' THEN 'unique'
            WHEN column_name = 'is_active' THEN 'domain'
            ELSE 'type' END AS rule,
       column_name, value, count(*) AS n_rows
FROM delivered_cells
GROUP BY table_name, column_name, value, usable
HAVING NOT usable OR (count(*) > 1 AND rule IN ('primary_key', 'unique'))
UNION ALL
SELECT table_name, 'foreign_key', column_name, value, count(*)
FROM delivered_cells child
WHERE column_name IN ('user_id', 'order_id', 'product_id') AND value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM delivered_cells parent
    WHERE parent.table_name = replace(child.column_name, '_id', 's')
      AND parent.column_name = child.column_name AND parent.value = child.value)
GROUP BY ALL
