-- with: delivered_cells, well_formed_records
WITH observations AS (
    SELECT product_id, price, received_at FROM good_products
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id, received_at)
    UNION ALL SELECT product_id, price, NULL FROM shop_products
),
changes AS (
    SELECT * FROM observations
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INTEGER AS version_no, price,
       received_at AS valid_from, lead(received_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
