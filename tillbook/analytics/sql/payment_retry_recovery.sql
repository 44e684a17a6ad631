WITH sequenced AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) AS step
    FROM shop_payments WHERE payment_date IS NOT NULL
),
cases AS (
    SELECT f.payment_method, r.payment_method AS new_method, r.amount, r.payment_date - f.payment_date AS days
    FROM sequenced f LEFT JOIN sequenced r ON r.order_id = f.order_id AND r.step > f.step AND r.status = 'succeeded'
    WHERE f.status = 'failed'
    QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY f.step, r.step) = 1
)
SELECT payment_method, count(*) AS failed_orders, count(amount) AS recovered_orders,
       count(*) FILTER (new_method <> payment_method) AS switched_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS recovered_amount, avg(days) AS mean_days_to_recover
FROM cases
GROUP BY payment_method
