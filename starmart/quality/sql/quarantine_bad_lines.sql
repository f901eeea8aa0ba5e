SELECT folder AS source_table, file_name, line_no, line_text, coalesce(shape_fault, 'bad_number') AS reason, bad_column
FROM split_lines LEFT JOIN bad_numbers USING (folder, file_name, line_no)
WHERE shape_fault IS NOT NULL OR bad_column IS NOT NULL
