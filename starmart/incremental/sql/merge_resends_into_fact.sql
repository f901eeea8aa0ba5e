SELECT origin, source_id, id AS employee_id, agency_id, title_code, fiscal_year, payroll_number,
       base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
FROM (
    SELECT 'payroll' AS origin, record_id AS source_id, *
    FROM pay_records ANTI JOIN winning_resends USING (person, fiscal_year, agency_id)
    UNION ALL BY NAME
    SELECT 'updated' AS origin, resend_id AS source_id, person AS id, *
    FROM winning_resends SEMI JOIN pay_records USING (person, fiscal_year, agency_id)
    UNION ALL BY NAME
    SELECT 'inserted' AS origin, resend_id AS source_id, person AS id, *
    FROM winning_resends ANTI JOIN pay_records USING (person, fiscal_year, agency_id)
)
