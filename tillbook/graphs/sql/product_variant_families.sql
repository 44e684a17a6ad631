WITH RECURSIVE parents AS (
    SELECT child.product_id, min(parent.product_id) AS parent_id
    FROM shop_products child
    JOIN (SELECT product_id, category, name || unnest([' Plus', ' Mini', ' XL']) AS name FROM shop_products) parent
      USING (category, name)
    GROUP BY ALL
),
lineage(product_id, ancestor_id, steps) AS (
    SELECT product_id, product_id, 0 FROM shop_products
    UNION ALL
    SELECT lineage.product_id, parent_id, steps + 1 FROM lineage JOIN parents ON parents.product_id = ancestor_id
),
subtrees AS (
    SELECT ancestor_id AS product_id, coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS subtree_revenue
    FROM lineage LEFT JOIN shop_order_items USING (product_id) GROUP BY ancestor_id
)
SELECT product_id, parent_id, arg_max(ancestor_id, steps) AS root_id, max(steps) AS depth, subtree_revenue
FROM lineage JOIN subtrees USING (product_id) LEFT JOIN parents USING (product_id)
GROUP BY ALL
