-- with: delivered_cells
WITH cells AS (
    SELECT DISTINCT *, trim(value, ' ') AS trimmed,
           translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           table_name || '.' || column_name AS place
    FROM delivered_cells WHERE value IS NOT NULL
),
parents AS (FROM cells WHERE place IN ('users.user_id', 'orders.order_id', 'products.product_id')),
reformatted AS (
    SELECT *, CASE WHEN column_name = 'is_active' THEN folded
                   WHEN column_name LIKE '%date' THEN split_part(trimmed, ' ', 1)
                   ELSE regexp_replace(trimmed, '^[+]([0-9])', '\1') END AS candidate
    FROM cells WHERE NOT usable
)
SELECT table_name, record_no, column_name, value AS old_value,
       if(CASE WHEN column_name = 'is_active' THEN candidate IN ('true', 'false')
               WHEN column_name LIKE '%date'
                   THEN candidate SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND candidate NOT LIKE '0000%'
                        AND try_cast(candidate AS DATE) IS NOT NULL
               WHEN column_name IN ('loyalty_score', 'inventory_count', 'quantity')
                   THEN candidate SIMILAR TO '-?[0-9]{1,18}'
               ELSE candidate SIMILAR TO '-?[0-9]{1,16}([.][0-9]{1,2})?' END, candidate, NULL) AS new_value
FROM reformatted
UNION ALL
SELECT table_name, record_no, column_name, value,
       (SELECT if(count(DISTINCT p.value) = 1, min(p.value), NULL)
        FROM parents AS p WHERE p.column_name = cells.column_name AND p.folded = cells.folded)
FROM cells ANTI JOIN parents USING (column_name, value)
WHERE place IN ('orders.user_id', 'order_items.order_id', 'order_items.product_id', 'payments.order_id')
