-- with: delivered_cells, well_formed_records
WITH opened AS (
    SELECT order_id, user_id, total_amount, received_at AS opened_at, received_at + INTERVAL 120 HOUR AS due_at
    FROM good_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, record_no) = 1
)
SELECT * FROM opened
WHERE due_at < (SELECT timezone('UTC', max(received_at))
                FROM (SELECT received_at FROM raw_orders UNION ALL SELECT received_at FROM raw_payments))
  AND NOT EXISTS (FROM good_payments p
                  WHERE p.order_id = opened.order_id AND p.status = 'succeeded' AND p.received_at <= due_at)
