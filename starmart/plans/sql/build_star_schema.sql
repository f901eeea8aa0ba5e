WITH tables AS (
    SELECT 'dim_agency' AS table_name, * FROM agency_master
    UNION ALL BY NAME SELECT 'dim_title' AS table_name, * FROM title_master
    UNION ALL BY NAME
    SELECT 'dim_employee' AS table_name, id AS employee_id, last_name, first_name,
           start_date AS agency_start_date, borough AS work_location_borough
    FROM staff_list LEFT JOIN employee_rollup USING (id)
    UNION ALL BY NAME
    SELECT 'fact_payroll' AS table_name, id AS employee_id, agency_id, title_code, fiscal_year, payroll_number,
           base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
    FROM pay_records
    UNION ALL BY NAME SELECT 'payroll_aggregate' AS table_name, * EXCLUDE records FROM agency_title_sums
), declared (table_name, column_name) AS (
    SELECT 'dim_agency', unnest(['agency_id', 'agency_name'])
    UNION ALL SELECT 'dim_title', unnest(['title_code', 'title_description'])
    UNION ALL SELECT 'dim_employee',
        unnest(['employee_id', 'last_name', 'first_name', 'agency_start_date', 'work_location_borough'])
    UNION ALL SELECT 'fact_payroll',
        unnest(['employee_id', 'agency_id', 'title_code', 'fiscal_year', 'payroll_number', 'base_salary',
                'regular_hours', 'regular_gross_paid', 'ot_hours', 'total_ot_paid', 'total_other_pay'])
    UNION ALL SELECT 'payroll_aggregate',
        unnest(['agency_id', 'title_code', 'base_salary', 'regular_gross_paid', 'total_ot_paid', 'ot_hours',
                'total_other_pay'])
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM tables) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell
)
SELECT table_name, column_name,
       (SELECT count(*) FROM tables WHERE tables.table_name = declared.table_name) AS row_count,
       count(cell) AS filled,
       CASE WHEN regexp_matches(column_name, '(salary|hours|paid|pay)$')
           THEN coalesce(sum(try_cast(cell AS DECIMAL(28, 2))), 0) END AS total
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY declared.table_name, column_name
