-- with: csv_records
SELECT export_id, file_name,
       count(line_no) AS record_count,
       header IS NOT NULL AS readable,
       if(header IS NULL, NULL, coalesce(array_to_string([n FOR n IN t.names IF n NOT IN header], ','), ''))
           AS missing_columns,
       len([n FOR n IN header IF n NOT IN t.names]) AS extra_columns,
       if(header IS NULL, NULL, count(line_no) FILTER (fields IS NULL OR len(fields) <> len(header))) AS bad_records
FROM (SELECT * FROM (SELECT DISTINCT export_id FROM csv_lines), csv_tables) t
LEFT JOIN csv_headers USING (export_id, file_name)
LEFT JOIN csv_records USING (export_id, file_name)
GROUP BY export_id, file_name, t.names, header
