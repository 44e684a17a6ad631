WITH buyers AS (
    SELECT user_id, list(DISTINCT date_trunc('month', order_date)::DATE) AS months
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(list_min(months)), max(list_max(months)), INTERVAL 1 MONTH))::DATE AS month
    FROM buyers
),
states AS (
    SELECT month, month IN months AS now, (month - INTERVAL 1 MONTH)::DATE IN months AS before,
           month = list_min(months) AS debut
    FROM calendar, buyers
)
SELECT strftime(month, '%Y-%m') AS order_month,
       count(*) FILTER (now) AS active_customers,
       count(*) FILTER (debut) AS new_customers,
       count(*) FILTER (now AND before) AS retained_customers,
       count(*) FILTER (now AND NOT before AND NOT debut) AS returning_customers,
       count(*) FILTER (before AND NOT now) AS lapsed_customers
FROM states
GROUP BY ALL
