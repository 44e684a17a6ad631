-- Sales by the customer's country and the product's category, in Spark SQL.
-- Lines are rolled up to orders and then to buyers, which counts both exactly without any DISTINCT.
WITH per_order AS (
    SELECT order_id, category, sum(quantity) AS units, sum(line_total) AS revenue
    FROM order_items JOIN products USING (product_id)
    GROUP BY order_id, category
),
paid_orders AS (
    SELECT DISTINCT order_id, true AS paid FROM payments WHERE status = 'succeeded'
),
per_buyer AS (
    SELECT user_id, category, count(*) AS order_count, sum(units) AS units, sum(revenue) AS revenue,
           sum(revenue) FILTER (WHERE paid) AS paid_revenue
    FROM per_order JOIN orders USING (order_id) LEFT JOIN paid_orders USING (order_id)
    GROUP BY user_id, category
)
SELECT country,
       category,
       sum(order_count) AS order_count,
       count(*) AS buyers,
       sum(units) AS units,
       sum(revenue)::decimal(28, 2) AS revenue,
       zeroifnull(sum(paid_revenue))::decimal(28, 2) AS paid_revenue
FROM per_buyer JOIN users USING (user_id)
GROUP BY country, category
ORDER BY country, category;
