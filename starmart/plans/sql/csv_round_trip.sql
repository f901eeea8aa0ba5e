WITH texts AS (
    SELECT record_id, CASE WHEN COLUMNS(* EXCLUDE record_id) NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '-nan', '-NaN', '<NA>', '#NA', '#N/A',
               '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN COLUMNS(* EXCLUDE record_id) END
    FROM (SELECT record_id, agency_name, employee_id, last_name, first_name, agency_start_date, work_location_borough,
                 title_description, leave_status_as_of_june30, pay_basis FROM payroll)
)
SELECT record_id, fiscal_year, payroll_number, agency_id, t.agency_name, t.employee_id, t.last_name, t.first_name,
       t.agency_start_date, t.work_location_borough, title_code, t.title_description, t.leave_status_as_of_june30,
       base_salary, t.pay_basis, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
FROM payroll JOIN texts t USING (record_id)
