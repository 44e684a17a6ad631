SELECT order_id, user_id, total_amount FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
