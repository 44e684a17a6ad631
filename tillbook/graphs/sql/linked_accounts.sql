WITH RECURSIVE tokens AS (
    SELECT user_id,
           'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM shop_users WHERE trim(email, ' ') <> ''
    UNION
    SELECT user_id, transaction_reference
    FROM shop_payments JOIN shop_orders USING (order_id) JOIN shop_users USING (user_id)
    WHERE transaction_reference SIMILAR TO 'TXN[0-9]+'
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM tokens a JOIN tokens b USING (token) WHERE a.user_id <> b.user_id
),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other
)
SELECT reach.user_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS group_revenue
FROM reach LEFT JOIN shop_orders o ON o.user_id = other
GROUP BY ALL
