SELECT person AS employee_id, fiscal_year, agency_id, versions, resend_id, issued_at, title_code,
       base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
FROM winning_resends
JOIN (SELECT person, fiscal_year, agency_id, count(DISTINCT resend_id) AS versions FROM usable_resends GROUP BY ALL)
    USING (person, fiscal_year, agency_id)
