WITH declared (dataset, column_name) AS (
    SELECT 'employee', unnest(['employee_id', 'last_name', 'first_name'])
    UNION ALL SELECT 'agency', unnest(['agency_id', 'agency_name'])
    UNION ALL SELECT 'title', unnest(['title_code', 'title_description'])
    UNION ALL SELECT 'payroll', column_name FROM (DESCRIBE SELECT * EXCLUDE (record_id, file_name, received_at) FROM payroll)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM good_lines) ON COLUMNS(* EXCLUDE uploaded) INTO NAME name VALUE cell
)
SELECT dataset, column_name,
       (SELECT count(*) FROM csv_files WHERE uploaded = dataset) AS file_count,
       (SELECT count(*) FROM good_lines WHERE uploaded = dataset) AS row_count,
       count(cell) AS filled,
       CASE WHEN regexp_matches(column_name, '(salary|hours|paid|pay)$')
           THEN coalesce(sum(try_cast(cell AS DECIMAL(18, 2))), 0) END AS total
FROM declared LEFT JOIN cells ON uploaded = dataset AND name = column_name
GROUP BY dataset, column_name
