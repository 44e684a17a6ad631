-- The lines of the expected CSV files split into fields, which are null where quoting is broken.
csv_tables(file_name, names) AS (VALUES
    ('users.csv', ['user_id', 'first_name', 'last_name', 'email', 'country', 'signup_date', 'segment',
                   'is_active', 'loyalty_score']),
    ('products.csv', ['product_id', 'name', 'category', 'price', 'currency', 'inventory_count', 'is_active']),
    ('orders.csv', ['order_id', 'user_id', 'order_date', 'status', 'shipping_method', 'discount_amount',
                    'total_amount', 'currency']),
    ('order_items.csv', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'line_total']),
    ('payments.csv', ['payment_id', 'order_id', 'payment_date', 'amount', 'status', 'payment_method',
                      'transaction_reference'])
),
csv_split AS (
    SELECT *,
           CASE WHEN line_text || ',' SIMILAR TO '(("([^"]|"")*"|[^",]*),)+' THEN
               [if(f LIKE '"%', replace(substr(f, 2, length(f) - 3), '""', '"'), substr(f, 1, length(f) - 1))
                FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
           END AS fields
    FROM csv_lines JOIN csv_tables USING (file_name)
),
csv_headers AS (SELECT export_id, file_name, names, fields AS header FROM csv_split WHERE line_no = 0),
csv_records AS (SELECT export_id, file_name, line_no, fields FROM csv_split WHERE line_no > 0 AND line_text <> ''),
csv_cells AS (
    SELECT export_id, file_name, line_no, column_name,
           list_contains(header, column_name) AS in_header,
           nullif(fields[list_max([i FOR i IN range(1, len(header) + 1) IF header[i] = column_name])], '') AS value
    FROM (SELECT *, unnest(names) AS column_name FROM csv_records JOIN csv_headers USING (export_id, file_name))
    WHERE fields IS NOT NULL AND header IS NOT NULL
)
