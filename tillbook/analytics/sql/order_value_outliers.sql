WITH known AS (SELECT order_id, user_id, segment, total_amount FROM shop_orders JOIN shop_users USING (user_id)),
quartiles AS (
    SELECT segment,
           list(total_amount ORDER BY total_amount)[ceil(count(*) / 4)::BIGINT]::DECIMAL(28, 2) AS q1,
           list(total_amount ORDER BY total_amount)[ceil(3 * count(*) / 4)::BIGINT]::DECIMAL(28, 2) AS q3
    FROM known GROUP BY segment
)
SELECT known.*, (q3 + 3 * (q3 - q1))::DECIMAL(28, 2) AS upper_fence
FROM known JOIN quartiles USING (segment)
WHERE total_amount > upper_fence
