-- Every business field of every delivered row, and whether it has the form of its type.
delivered_text AS (
    SELECT 'users' AS table_name, * FROM raw_users
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, received_at))))
    UNION ALL SELECT 'products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, received_at))))
    UNION ALL SELECT 'orders', * FROM raw_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, received_at))))
    UNION ALL SELECT 'order_items', * FROM raw_order_items
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, received_at))))
    UNION ALL SELECT 'payments', * FROM raw_payments
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_no, received_at))))
),
delivered_cells AS (
    SELECT table_name, record_no, column_name, nullif(value, '') AS value,
           coalesce(value, '') <> '' AND CASE
               WHEN column_name IN ('signup_date', 'order_date', 'payment_date')
                   THEN value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND value NOT LIKE '0000%'
                        AND try_cast(value AS DATE) IS NOT NULL
               WHEN column_name IN ('loyalty_score', 'inventory_count', 'quantity')
                   THEN value SIMILAR TO '-?[0-9]{1,18}'
               WHEN column_name IN ('price', 'discount_amount', 'total_amount', 'unit_price', 'line_total', 'amount')
                   THEN value SIMILAR TO '-?[0-9]{1,16}([.][0-9]{1,2})?'
               WHEN column_name = 'is_active' THEN value IN ('true', 'false')
               ELSE true
           END AS usable
    FROM delivered_text
)
