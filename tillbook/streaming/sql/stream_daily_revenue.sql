-- with: delivered_cells, well_formed_records
SELECT order_date, segment, count(*) AS order_count, sum(total_amount)::DECIMAL(28, 2) AS revenue,
       sum(if(status = 'cancelled', total_amount, 0))::DECIMAL(28, 2) AS cancelled_revenue
FROM newest_orders LEFT JOIN shop_users USING (user_id)
GROUP BY ALL
