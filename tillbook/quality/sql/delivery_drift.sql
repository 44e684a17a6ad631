-- with: delivered_cells, well_formed_records
WITH sides AS (
    SELECT 'users' AS table_name, true AS is_stored, * FROM shop_users
    UNION ALL BY NAME SELECT 'users' AS table_name, false AS is_stored, * FROM newest_users
    UNION ALL BY NAME SELECT 'products' AS table_name, true AS is_stored, * FROM shop_products
    UNION ALL BY NAME SELECT 'products' AS table_name, false AS is_stored, * FROM newest_products
    UNION ALL BY NAME SELECT 'orders' AS table_name, true AS is_stored, * FROM shop_orders
    UNION ALL BY NAME SELECT 'orders' AS table_name, false AS is_stored, * FROM newest_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, true AS is_stored, * FROM shop_order_items
    UNION ALL BY NAME SELECT 'order_items' AS table_name, false AS is_stored, * FROM newest_order_items
    UNION ALL BY NAME SELECT 'payments' AS table_name, true AS is_stored, * FROM shop_payments
    UNION ALL BY NAME SELECT 'payments' AS table_name, false AS is_stored, * FROM newest_payments
),
compared AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name, kind FROM (VALUES
        ('users', 'country segment is_active', 'category'), ('users', 'loyalty_score', 'number'),
        ('products', 'category currency is_active', 'category'), ('products', 'price inventory_count', 'number'),
        ('orders', 'status shipping_method currency', 'category'), ('orders', 'discount_amount total_amount', 'number'),
        ('order_items', 'quantity unit_price line_total', 'number'),
        ('payments', 'status payment_method', 'category'), ('payments', 'amount', 'number')
    ) AS listed(table_name, names, kind)
),
counts AS (
    SELECT table_name, column_name, try_cast(value AS DECIMAL(21, 2)) AS number,
           count(*) FILTER (is_stored) AS s, count(*) FILTER (NOT is_stored) AS d
    FROM (
        UNPIVOT (SELECT table_name, is_stored, COLUMNS(* EXCLUDE (table_name, is_stored))::VARCHAR FROM sides)
        ON COLUMNS(* EXCLUDE (table_name, is_stored)) INTO NAME column_name VALUE value
    ) SEMI JOIN compared USING (table_name, column_name)
    GROUP BY table_name, column_name, value
),
gaps AS (
    SELECT *, abs(s / sum(s) OVER whole - d / sum(d) OVER whole) AS share_gap,
           abs(sum(s) OVER up_to / sum(s) OVER whole - sum(d) OVER up_to / sum(d) OVER whole) AS cumulative_gap
    FROM counts
    WINDOW whole AS (PARTITION BY table_name, column_name),
           up_to AS (PARTITION BY table_name, column_name ORDER BY number)
)
SELECT table_name, column_name, kind,
       coalesce(sum(s), 0)::BIGINT AS stored_rows, coalesce(sum(d), 0)::BIGINT AS delivered_rows,
       if(sum(s) > 0 AND sum(d) > 0, if(kind = 'category', sum(share_gap) / 2, max(cumulative_gap)), NULL) AS distance
FROM compared LEFT JOIN gaps USING (table_name, column_name)
GROUP BY table_name, column_name, kind
