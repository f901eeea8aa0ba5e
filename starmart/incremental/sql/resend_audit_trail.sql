WITH versions AS (
    SELECT *, [base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay] AS amounts,
           lag(amounts) OVER (PARTITION BY person, fiscal_year, agency_id
                              ORDER BY issued_at NULLS FIRST, resend_id, record_id) AS earlier
    FROM (FROM person_records UNION ALL BY NAME FROM usable_resends)
)
FROM (
    SELECT resend_id,
           unnest(['base_salary', 'regular_hours', 'regular_gross_paid', 'ot_hours', 'total_ot_paid',
                   'total_other_pay']) AS measure,
           person AS employee_id, fiscal_year, agency_id, unnest(earlier) AS old_value, unnest(amounts) AS new_value
    FROM versions WHERE resend_id IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
