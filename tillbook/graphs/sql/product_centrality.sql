WITH RECURSIVE arcs AS (
    SELECT a.product_id, b.product_id AS target, count(DISTINCT order_id) AS weight
    FROM shop_order_items a JOIN shop_order_items b USING (order_id)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
),
nodes AS (
    SELECT product_id, count(*) AS neighbours, sum(weight) AS strength, count(*) OVER () AS n
    FROM arcs GROUP BY product_id
),
scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (product_id) JOIN arcs USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT product_id, neighbours, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20
