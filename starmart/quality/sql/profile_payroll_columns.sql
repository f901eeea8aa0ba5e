WITH source AS (SELECT * EXCLUDE (record_id, file_name, received_at) FROM payroll),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM source) ON COLUMNS(*) INTO NAME column_name VALUE cell),
declared AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, file_name, received_at) FROM payroll)
)
SELECT column_name, (SELECT count(*) FROM source) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (regexp_matches(cell, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$')), NULL) AS padded_count,
       if(is_text, max(length(cell))::INTEGER, NULL) AS max_length,
       if(is_text, NULL, min(try_cast(cell AS DECIMAL(28, 2)))) AS min_value,
       if(is_text, NULL, max(try_cast(cell AS DECIMAL(28, 2)))) AS max_value
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
