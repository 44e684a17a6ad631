SELECT order_id, total_amount,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid_amount,
       (paid_amount - total_amount)::DECIMAL(28, 2) AS difference
FROM shop_orders LEFT JOIN shop_payments USING (order_id)
GROUP BY order_id, total_amount
HAVING abs(difference) > 0.01
