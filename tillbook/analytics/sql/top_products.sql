SELECT product_id, (row_number() OVER (ORDER BY sum(line_total) DESC, product_id))::INTEGER AS rank_no, name,
       sum(line_total)::DECIMAL(28, 2) AS revenue
FROM shop_products JOIN shop_order_items USING (product_id)
GROUP BY product_id, name
QUALIFY rank_no <= 5
