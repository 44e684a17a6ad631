-- with: delivered_cells
WITH records AS (
    SELECT record_no,
           map(list(column_name), list(if(usable, value, NULL))) AS field,
           list(if(usable OR value IS NULL, '', column_name)) AS failed
    FROM (SELECT DISTINCT * FROM delivered_cells WHERE table_name = 'orders')
    GROUP BY ALL
)
SELECT record_no,
       field['order_id'] AS order_id,
       field['user_id'] AS user_id,
       field['order_date']::DATE AS order_date,
       field['status'] AS status,
       field['shipping_method'] AS shipping_method,
       field['discount_amount']::DECIMAL(18, 2) AS discount_amount,
       field['total_amount']::DECIMAL(18, 2) AS total_amount,
       field['currency'] AS currency,
       coalesce(array_to_string([n FOR n IN ['order_date', 'discount_amount', 'total_amount'] IF n IN failed], ','), '')
           AS failed_columns
FROM records
