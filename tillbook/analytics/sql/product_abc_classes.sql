WITH earners AS (
    SELECT product_id, sum(line_total)::DECIMAL(28, 2) AS revenue
    FROM shop_products JOIN shop_order_items USING (product_id) GROUP BY product_id HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM earners WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, rank_no, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 5 * (so_far - revenue) < 4 * total THEN 'A'
            WHEN 20 * (so_far - revenue) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
