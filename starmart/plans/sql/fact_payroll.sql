SELECT id AS employee_id, agency_id, title_code, fiscal_year, payroll_number,
       base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
FROM pay_records
