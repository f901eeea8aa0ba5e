SELECT record_id, min(record_id) OVER copies AS original_id,
       file_name = arg_min(file_name, record_id) OVER copies AS same_file, paid AS pay
FROM pay_records
WINDOW copies AS (
    PARTITION BY fiscal_year, payroll_number, agency_id, agency_name, employee_id, last_name, first_name,
                 agency_start_date, work_location_borough, title_code, title_description, leave_status_as_of_june30,
                 base_salary, pay_basis, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
)
QUALIFY record_id <> original_id
