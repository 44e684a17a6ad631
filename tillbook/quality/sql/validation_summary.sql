SELECT 'Every order should have at least one order_item' AS check_name,
       if(count(*) = 0, 'pass', 'fail') AS status,
       count(*) AS details
FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
UNION ALL
SELECT 'Payments roughly match order totals', if(count(*) = 0, 'pass', 'warn'), count(*)
FROM shop_orders o
WHERE abs((SELECT coalesce(sum(amount), 0) FROM shop_payments p WHERE p.order_id = o.order_id) - total_amount) > 0.01
