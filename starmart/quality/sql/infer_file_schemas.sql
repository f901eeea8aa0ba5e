SELECT file_name, place::INTEGER AS position, column_name, count(cell) AS filled,
       count(line_no) - count(cell) AS null_cells,
       CASE WHEN count(cell) = 0 THEN 'unknown'
            WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT folder, file_name, generate_subscripts(headers, 1) AS place, unnest(headers) AS column_name FROM csv_files)
LEFT JOIN csv_cells USING (folder, file_name, place)
WHERE folder = 'csv_lines'
GROUP BY file_name, place, column_name
