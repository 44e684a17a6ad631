SELECT payment_id, (row_number() OVER (ORDER BY amount DESC, payment_id))::INTEGER AS rank_no, order_id, user_id,
       o.status AS order_status, p.status AS payment_status, amount
FROM shop_payments p JOIN shop_orders o USING (order_id)
WHERE p.status <> 'succeeded'
QUALIFY rank_no <= 5
