-- with: csv_records
WITH cells AS (
    SELECT *, column_name = replace(file_name, 's.csv', '_id') AS is_key FROM csv_cells WHERE in_header
),
verdicts AS (
    SELECT export_id, CASE
        WHEN export_id NOT IN (SELECT export_id FROM csv_headers GROUP BY ALL HAVING count(*) = 5) THEN 'missing_file'
        WHEN export_id IN (SELECT export_id FROM csv_split WHERE line_no >= 0 AND fields IS NULL) THEN 'broken_quoting'
        WHEN export_id IN (SELECT export_id FROM csv_headers
                           WHERE NOT list_has_all(header || ['discount_amount'], names))
            THEN 'missing_column'
        WHEN export_id IN (SELECT export_id FROM cells WHERE value IS NULL OR NOT CASE
            WHEN ends_with(column_name, '_date')
                THEN value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND value NOT LIKE '0000%'
                     AND try_cast(value AS DATE) IS NOT NULL
            WHEN column_name IN ('loyalty_score', 'inventory_count', 'quantity') THEN value SIMILAR TO '-?[0-9]{1,18}'
            WHEN column_name SIMILAR TO '.*(price|amount|total)' THEN value SIMILAR TO '-?[0-9]{1,16}([.][0-9]{1,2})?'
            WHEN column_name = 'is_active' THEN value IN ('true', 'false')
            END) THEN 'bad_value'
        WHEN export_id IN (SELECT export_id FROM cells WHERE is_key OR column_name = 'email'
                           GROUP BY export_id, column_name, value HAVING count(*) > 1) THEN 'repeated_key'
        WHEN export_id IN (SELECT export_id FROM cells WHERE ends_with(column_name, '_id')
                           GROUP BY export_id, column_name, value HAVING NOT bool_or(is_key)) THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT export_id FROM csv_lines)
)
SELECT v.export_id, outcome, count(*) FILTER (is_key) AS rows_loaded,
       sum(if(column_name = 'total_amount', try_cast(value AS DECIMAL(18, 2)), 0))::DECIMAL(28, 2) AS revenue
FROM verdicts v LEFT JOIN cells ON cells.export_id = v.export_id AND outcome = 'accepted'
GROUP BY ALL
