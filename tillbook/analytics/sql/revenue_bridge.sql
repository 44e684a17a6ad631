WITH figures AS (
    SELECT *,
           (SELECT coalesce(sum(line_total), 0) FROM shop_order_items i WHERE i.order_id = o.order_id) AS lines,
           (SELECT coalesce(sum(amount), 0) FROM shop_payments p
            WHERE p.order_id = o.order_id AND p.status = 'succeeded') AS paid
    FROM shop_orders o
)
SELECT strftime(order_date, '%Y-%m') AS order_month, currency,
       sum(lines)::DECIMAL(28, 2) AS gross,
       sum(discount_amount)::DECIMAL(28, 2) AS discounts,
       sum(total_amount - lines + discount_amount)::DECIMAL(28, 2) AS adjustments,
       sum(total_amount)::DECIMAL(28, 2) AS booked,
       sum(if(status = 'cancelled', total_amount, 0))::DECIMAL(28, 2) AS cancelled,
       sum(paid)::DECIMAL(28, 2) AS collected,
       sum(total_amount - paid)::DECIMAL(28, 2) AS uncollected
FROM figures
GROUP BY ALL
