-- The stored tables under their plain names.
users AS (SELECT * FROM shop_users),
orders AS (SELECT * FROM shop_orders),
payments AS (SELECT * FROM shop_payments)
