WITH tokens AS (
    -- The two prefixes are the key `demo`, padded to 64 bytes and combined by XOR with 0x5C and with 0x36.
    SELECT text, sha256(encode('8913' || repeat('\', 60)) || unhex(sha256('RS[Y' || repeat('6', 60) || text))) AS token
    FROM (
        SELECT unnest([user_id, first_name, last_name, email]) AS text FROM shop_users
        UNION SELECT transaction_reference FROM shop_payments
    )
)
SELECT (SELECT token FROM tokens WHERE text = u.user_id) AS user_id,
       (SELECT token FROM tokens WHERE text = u.first_name) AS first_name,
       (SELECT token FROM tokens WHERE text = u.last_name) AS last_name,
       (SELECT token FROM tokens WHERE text = u.email) AS email,
       date_trunc('month', u.signup_date)::DATE AS signup_date,
       (SELECT count(*) FROM shop_orders AS o WHERE o.user_id = u.user_id) AS order_count,
       (SELECT coalesce(sum(total_amount), 0)::DECIMAL(28, 2) FROM shop_orders AS o
        WHERE o.user_id = u.user_id) AS revenue,
       (SELECT min(token)
        FROM shop_orders AS o JOIN shop_payments USING (order_id) JOIN tokens ON text = transaction_reference
        WHERE o.user_id = u.user_id) AS lowest_reference
FROM shop_users AS u
