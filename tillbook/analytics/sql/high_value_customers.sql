-- with: stored_rows, customer_values
SELECT user_id, (row_number() OVER (ORDER BY revenue DESC, user_id))::INTEGER AS rank_no,
       first_name || ' ' || last_name AS name, segment, revenue::DECIMAL(28, 2) AS revenue
FROM customer_values
QUALIFY rank_no <= 5
