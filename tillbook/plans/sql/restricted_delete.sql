SELECT product_id, count(order_item_id) AS n_references, count(order_item_id) = 0 AS deletable
FROM shop_products LEFT JOIN shop_order_items USING (product_id)
WHERE product_id IN (SELECT target_key FROM delete_requests WHERE target_table = 'products')
GROUP BY product_id
