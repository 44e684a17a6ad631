-- with: delivered_cells, well_formed_records
SELECT order_id, if(total_amount IS NULL, 'unknown_order', 'mismatch') AS issue, total_amount,
       coalesce(paid, 0)::DECIMAL(28, 2) AS paid_amount, (paid_amount - total_amount)::DECIMAL(28, 2) AS difference
FROM newest_orders FULL JOIN (SELECT order_id, sum(amount) AS paid FROM newest_payments GROUP BY ALL) USING (order_id)
WHERE total_amount IS NULL OR abs(difference) > 0.01
