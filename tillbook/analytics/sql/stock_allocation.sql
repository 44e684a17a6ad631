WITH queue AS (
    SELECT *, greatest(inventory_count, 0) AS stock,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id, order_item_id)
               AS wanted
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND status = 'processing'
)
SELECT order_item_id, order_id, product_id,
       (least(wanted, stock) - least(wanted - quantity, stock))::BIGINT AS allocated_units,
       quantity - allocated_units AS short_units
FROM queue
