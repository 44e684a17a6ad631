-- with: delivered_cells, well_formed_records
SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(hours) AS window_start, payment_method,
       count(*) AS record_count, count(*) FILTER (status <> 'succeeded') AS failures,
       failures / record_count AS failure_rate
FROM good_payments, range(0, 24, 6) earlier(hours)
GROUP BY window_start, payment_method
