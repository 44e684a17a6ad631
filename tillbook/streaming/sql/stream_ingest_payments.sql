-- with: delivered_cells, well_formed_records
SELECT timezone('UTC', r.received_at)::DATE AS received_day,
       count(amount) AS loaded, count(*) - count(amount) AS quarantined,
       count(*) FILTER (timezone('UTC', r.received_at)::DATE - payment_date > 5) AS backdated,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS loaded_amount
FROM (SELECT DISTINCT record_no, received_at FROM raw_payments) r LEFT JOIN good_payments USING (record_no)
GROUP BY received_day
