SELECT order_id, user_id, strftime(order_date, '%Y-%m') AS order_month, status, total_amount, segment, country,
       strftime(signup_date, '%Y-%m') AS cohort_month,
       (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.order_id) AS line_count,
       (SELECT coalesce(sum(line_total), 0) FROM shop_order_items i WHERE i.order_id = o.order_id)::DECIMAL(28, 2)
           AS lines_total,
       (SELECT count(*) FROM shop_payments p WHERE p.order_id = o.order_id) AS payment_count,
       (SELECT coalesce(sum(amount), 0) FROM shop_payments p
        WHERE p.order_id = o.order_id AND p.status = 'succeeded')::DECIMAL(28, 2) AS collected
FROM shop_orders o LEFT JOIN shop_users USING (user_id)
