WITH balances AS (
    SELECT user_id, status, max(order_date) OVER () - order_date AS age,
           total_amount - (SELECT coalesce(sum(amount), 0) FROM shop_payments p
                           WHERE p.order_id = o.order_id AND p.status = 'succeeded') AS balance
    FROM shop_orders o
)
SELECT user_id, count(*) AS open_orders, sum(balance)::DECIMAL(28, 2) AS outstanding,
       sum(if(age BETWEEN 0 AND 30, balance, 0))::DECIMAL(28, 2) AS due_0_30,
       sum(if(age BETWEEN 31 AND 60, balance, 0))::DECIMAL(28, 2) AS due_31_60,
       sum(if(age BETWEEN 61 AND 90, balance, 0))::DECIMAL(28, 2) AS due_61_90,
       sum(if(age > 90, balance, 0))::DECIMAL(28, 2) AS due_over_90,
       sum(if(age IS NULL, balance, 0))::DECIMAL(28, 2) AS due_undated
FROM balances
WHERE status <> 'cancelled' AND balance > 0.01
GROUP BY ALL
