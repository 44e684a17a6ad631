WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
