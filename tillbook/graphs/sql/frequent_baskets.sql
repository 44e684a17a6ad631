WITH members AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
needed AS (SELECT greatest(10, ceil(count(DISTINCT order_id) / 100000)) FROM members),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS bundle
    FROM members a JOIN members b USING (order_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY bundle) >= (FROM needed)
),
threes AS (
    SELECT order_id, list_append(twos.bundle, product_id) AS bundle
    FROM twos JOIN members USING (order_id) WHERE product_id > twos.bundle[2]
    QUALIFY count(*) OVER (PARTITION BY twos.bundle, product_id) >= (FROM needed)
),
fours AS (
    SELECT order_id, list_append(threes.bundle, product_id) AS bundle
    FROM threes JOIN members USING (order_id) WHERE product_id > threes.bundle[3]
    QUALIFY count(*) OVER (PARTITION BY threes.bundle, product_id) >= (FROM needed)
)
SELECT array_to_string(bundle, ',') AS product_ids, len(bundle)::INTEGER AS bundle_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM (FROM threes UNION ALL FROM fours)
GROUP BY bundle
