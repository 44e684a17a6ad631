SELECT payment_id, first(payment_id) OVER charge AS original_payment_id, order_id, amount,
       (payment_date - first(payment_date) OVER charge)::INTEGER AS days_after
FROM shop_payments
WHERE status = 'succeeded'
WINDOW charge AS (PARTITION BY order_id, amount, transaction_reference ORDER BY payment_date NULLS LAST, payment_id)
QUALIFY row_number() OVER charge > 1
