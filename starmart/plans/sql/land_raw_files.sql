WITH landed AS (
    SELECT folder, file_name, count(*) AS rows_landed, sum(regular_gross_paid) AS gross_paid,
           CASE any_value(handed_over)
               WHEN 'employee' THEN 3 * count(*) - count(employee_id) - count(last_name) - count(first_name)
               WHEN 'agency' THEN 2 * count(*) - count(agency_id) - count(agency_name)
               WHEN 'title' THEN 2 * count(*) - count(title_code) - count(title_description)
               ELSE 19 * count(*) - count(fiscal_year) - count(payroll_number) - count(agency_id)
                   - count(agency_name) - count(employee_id) - count(last_name) - count(first_name)
                   - count(agency_start_date) - count(work_location_borough) - count(title_code)
                   - count(title_description) - count(leave_status_as_of_june30) - count(base_salary)
                   - count(pay_basis) - count(regular_hours) - count(regular_gross_paid) - count(ot_hours)
                   - count(total_ot_paid) - count(total_other_pay) END AS null_cells
    FROM good_lines GROUP BY folder, file_name
), delivered AS (SELECT folder, file_name, count(*) AS lines FROM split_lines GROUP BY ALL)
SELECT handed_over AS dataset, file_name, coalesce(rows_landed, 0) AS rows_landed,
       coalesce(lines, 0) - coalesce(rows_landed, 0) AS bad_lines, coalesce(null_cells, 0) AS null_cells,
       coalesce(if(handed_over = 'payroll', gross_paid, 0), 0) AS gross_paid
FROM csv_files LEFT JOIN landed USING (folder, file_name) LEFT JOIN delivered USING (folder, file_name)
WHERE handed_over IS NOT NULL
