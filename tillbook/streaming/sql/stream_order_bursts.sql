-- with: delivered_cells, well_formed_records
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) + INTERVAL 30 MINUTE
              AS after_pause
    FROM good_orders
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY received_at) AS burst FROM marked
)
SELECT user_id, min(received_at) AS first_at, max(received_at) AS last_at,
       count(DISTINCT order_id) AS order_count, count(*) AS record_count
FROM numbered
GROUP BY user_id, burst
HAVING order_count >= 2
