WITH daily AS (
    SELECT payment_method, payment_date, count(*) AS attempts, count(*) FILTER (status <> 'succeeded') AS failures
    FROM shop_payments GROUP BY ALL
),
compared AS (
    SELECT d.*, sum(b.failures) / sum(b.attempts) AS baseline_rate
    FROM daily d JOIN daily b
      ON b.payment_method = d.payment_method AND d.payment_date - b.payment_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, (failures - attempts * baseline_rate) / sqrt(attempts * baseline_rate * (1 - baseline_rate)) AS z_score
FROM compared
WHERE baseline_rate > 0 AND baseline_rate < 1 AND round(z_score, 6) > 3
