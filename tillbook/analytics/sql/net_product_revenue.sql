WITH cents AS (
    SELECT order_id, order_item_id, product_id, line_total,
           (total_amount::DECIMAL(30, 2) * 100)::HUGEINT AS total,
           (line_total::DECIMAL(30, 2) * 100)::HUGEINT AS part,
           sum(part) OVER (PARTITION BY order_id) AS whole
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE line_total > 0
),
floors AS (
    SELECT *, (total * part % whole + whole) % whole AS remainder, (total * part - remainder) // whole AS low FROM cents
),
shares AS (
    SELECT *, low + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, order_item_id)
                     <= total - sum(low) OVER (PARTITION BY order_id))::INTEGER AS share
    FROM floors
)
SELECT product_id, count(*) AS line_count, sum(line_total)::DECIMAL(28, 2) AS gross_revenue,
       (sum(share)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS net_revenue
FROM shares
GROUP BY ALL
