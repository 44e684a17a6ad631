SELECT user_id, count(*) AS attempts, count(*) FILTER (p.status = 'succeeded') AS successes,
       successes / attempts AS payment_success_ratio
FROM shop_orders LEFT JOIN shop_payments p USING (order_id)
GROUP BY user_id
