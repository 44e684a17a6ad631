SELECT order_id, total_amount,
       greatest(sum(line_total) - discount_amount, 0)::DECIMAL(28, 2) AS expected_total,
       (total_amount - expected_total)::DECIMAL(28, 2) AS difference,
       count(*) FILTER (abs(line_total - quantity * unit_price::DECIMAL(38, 2)) > 0.01) AS bad_lines
FROM shop_orders JOIN shop_order_items USING (order_id)
GROUP BY order_id, total_amount, discount_amount
HAVING abs(difference) > 0.01 OR bad_lines > 0
