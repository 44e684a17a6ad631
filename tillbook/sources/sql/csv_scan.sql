-- with: csv_records
SELECT export_id, file_name, line_no, column_name, value AS field_value FROM csv_cells
