WITH durations AS (
    SELECT segment, first_order IS NOT NULL AS converts,
           greatest(coalesce(first_order, last_day) - signup_date, 0) AS duration
    FROM shop_users
    LEFT JOIN (SELECT user_id, min(order_date) AS first_order FROM shop_orders GROUP BY ALL) USING (user_id),
    (SELECT max(order_date) AS last_day FROM shop_orders)
    WHERE signup_date <= last_day
),
days AS (
    SELECT segment, day_no::INTEGER AS day_no,
           (SELECT count(*) FROM durations AS d WHERE d.segment = c.segment AND d.duration >= c.day_no) AS at_risk,
           converted
    FROM (SELECT segment, duration AS day_no, count(*) AS converted FROM durations WHERE converts GROUP BY ALL) AS c
)
SELECT *, 1 - product(1 - converted / at_risk) OVER (PARTITION BY segment ORDER BY day_no) AS conversion_rate FROM days
