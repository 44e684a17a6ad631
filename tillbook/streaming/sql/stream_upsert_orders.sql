-- with: delivered_cells, well_formed_records
SELECT * EXCLUDE (record_no, received_at), record_no FROM newest_orders
UNION ALL
SELECT *, NULL FROM shop_orders ANTI JOIN newest_orders USING (order_id)
