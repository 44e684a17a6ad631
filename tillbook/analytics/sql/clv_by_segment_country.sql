-- with: stored_rows, customer_values
SELECT ['segment_country', 'segment', 'country', 'total'][grouping(segment, country) + 1] AS grain,
       segment, country,
       count(*) AS customers,
       sum(revenue)::DECIMAL(28, 2) AS total_revenue,
       avg(order_value) AS avg_order_value,
       avg(success) AS successful_payment_ratio
FROM customer_values
GROUP BY CUBE (segment, country)
HAVING count(*) > 0
