WITH uploads AS (
    SELECT *, nullif(regexp_replace(employee_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS id FROM good_lines
), sums AS (
    SELECT agency_id, title_code,
           coalesce(sum(base_salary), 0) AS base_salary, coalesce(sum(regular_gross_paid), 0) AS regular_gross_paid,
           coalesce(sum(total_ot_paid), 0) AS total_ot_paid, coalesce(sum(ot_hours), 0) AS ot_hours,
           coalesce(sum(total_other_pay), 0) AS total_other_pay,
           count(DISTINCT id) FILTER (id IN (SELECT id FROM uploads WHERE uploaded = 'employee')) AS listed_employees
    FROM uploads WHERE uploaded = 'payroll' AND agency_id IS NOT NULL AND title_code IS NOT NULL
    GROUP BY agency_id, title_code
), agencies AS (
    SELECT agency_id, min(agency_name) AS agency_name FROM uploads WHERE uploaded = 'agency' GROUP BY ALL
), titles AS (
    SELECT title_code, min(title_description) AS title_description FROM uploads WHERE uploaded = 'title' GROUP BY ALL
    UNION ALL
    SELECT title_code, any_value(title_description ORDER BY file_name, line_no) FROM uploads
    WHERE uploaded = 'payroll' AND NOT EXISTS (FROM csv_files WHERE uploaded = 'title') GROUP BY ALL
)
SELECT agency_id, title_code, agency_name, title_description, sums.* EXCLUDE (agency_id, title_code)
FROM sums LEFT JOIN agencies USING (agency_id) LEFT JOIN titles USING (title_code)
