-- with: delivered_cells
WITH declared AS (
    SELECT substr(table_name, 5) AS table_name, column_name
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND column_name NOT IN ('record_no', 'received_at')
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM delivered_cells
)
SELECT table_name, column_name,
       count(record_no) AS n_rows,
       count(record_no) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct,
       min(length(value))::INTEGER AS min_length,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
