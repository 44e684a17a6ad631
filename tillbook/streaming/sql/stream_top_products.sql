-- with: delivered_cells, well_formed_records
WITH lines AS (
    SELECT min(received_at)::DATE AS received_day, arg_max(product_id, record_no) AS product_id,
           arg_max(line_total, record_no) AS line_total
    FROM good_order_items GROUP BY order_item_id
)
SELECT received_day,
       (row_number() OVER (PARTITION BY received_day ORDER BY sum(line_total) DESC, product_id))::INTEGER AS rank_no,
       product_id, name, sum(line_total)::DECIMAL(28, 2) AS revenue
FROM lines LEFT JOIN shop_products USING (product_id)
GROUP BY received_day, product_id, name
QUALIFY rank_no <= 5
