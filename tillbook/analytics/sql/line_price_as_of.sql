-- with: delivered_cells, well_formed_records
WITH priced AS (
    SELECT order_item_id, product_id, unit_price,
           coalesce((SELECT price FROM good_products p
                     WHERE p.product_id = line.product_id AND p.received_at <= line.received_at
                     ORDER BY p.received_at DESC, p.record_no DESC LIMIT 1),
                    (SELECT price FROM shop_products p WHERE p.product_id = line.product_id)) AS list_price
    FROM newest_order_items line
)
SELECT *, (unit_price::DECIMAL(28, 2) - list_price)::DECIMAL(28, 2) AS price_gap FROM priced
