-- with: delivered_cells, well_formed_records
SELECT table_name, row_key,
       CASE WHEN is_new THEN 'added' WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS change_type,
       if(is_new, '', differing) AS changed_columns
FROM (
    SELECT 'users', user_id, s.user_id IS NULL, concat_ws(',',
        if(n.first_name IS DISTINCT FROM s.first_name, 'first_name', NULL),
        if(n.last_name IS DISTINCT FROM s.last_name, 'last_name', NULL),
        if(n.email IS DISTINCT FROM s.email, 'email', NULL),
        if(n.country IS DISTINCT FROM s.country, 'country', NULL),
        if(n.signup_date IS DISTINCT FROM s.signup_date, 'signup_date', NULL),
        if(n.segment IS DISTINCT FROM s.segment, 'segment', NULL),
        if(n.is_active IS DISTINCT FROM s.is_active, 'is_active', NULL),
        if(n.loyalty_score IS DISTINCT FROM s.loyalty_score, 'loyalty_score', NULL))
    FROM newest_users n LEFT JOIN shop_users s USING (user_id)
    UNION ALL
    SELECT 'products', product_id, s.product_id IS NULL, concat_ws(',',
        if(n.name IS DISTINCT FROM s.name, 'name', NULL),
        if(n.category IS DISTINCT FROM s.category, 'category', NULL),
        if(n.price IS DISTINCT FROM s.price, 'price', NULL),
        if(n.currency IS DISTINCT FROM s.currency, 'currency', NULL),
        if(n.inventory_count IS DISTINCT FROM s.inventory_count, 'inventory_count', NULL),
        if(n.is_active IS DISTINCT FROM s.is_active, 'is_active', NULL))
    FROM newest_products n LEFT JOIN shop_products s USING (product_id)
    UNION ALL
    SELECT 'orders', order_id, s.order_id IS NULL, concat_ws(',',
        if(n.user_id IS DISTINCT FROM s.user_id, 'user_id', NULL),
        if(n.order_date IS DISTINCT FROM s.order_date, 'order_date', NULL),
        if(n.status IS DISTINCT FROM s.status, 'status', NULL),
        if(n.shipping_method IS DISTINCT FROM s.shipping_method, 'shipping_method', NULL),
        if(n.discount_amount IS DISTINCT FROM s.discount_amount, 'discount_amount', NULL),
        if(n.total_amount IS DISTINCT FROM s.total_amount, 'total_amount', NULL),
        if(n.currency IS DISTINCT FROM s.currency, 'currency', NULL))
    FROM newest_orders n LEFT JOIN shop_orders s USING (order_id)
    UNION ALL
    SELECT 'order_items', order_item_id, s.order_item_id IS NULL, concat_ws(',',
        if(n.order_id IS DISTINCT FROM s.order_id, 'order_id', NULL),
        if(n.product_id IS DISTINCT FROM s.product_id, 'product_id', NULL),
        if(n.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
        if(n.unit_price IS DISTINCT FROM s.unit_price, 'unit_price', NULL),
        if(n.line_total IS DISTINCT FROM s.line_total, 'line_total', NULL))
    FROM newest_order_items n LEFT JOIN shop_order_items s USING (order_item_id)
    UNION ALL
    SELECT 'payments', payment_id, s.payment_id IS NULL, concat_ws(',',
        if(n.order_id IS DISTINCT FROM s.order_id, 'order_id', NULL),
        if(n.payment_date IS DISTINCT FROM s.payment_date, 'payment_date', NULL),
        if(n.amount IS DISTINCT FROM s.amount, 'amount', NULL),
        if(n.status IS DISTINCT FROM s.status, 'status', NULL),
        if(n.payment_method IS DISTINCT FROM s.payment_method, 'payment_method', NULL),
        if(n.transaction_reference IS DISTINCT FROM s.transaction_reference, 'transaction_reference', NULL))
    FROM newest_payments n LEFT JOIN shop_payments s USING (payment_id)
) compared(table_name, row_key, is_new, differing)
