SELECT agency_id, title_code, count(*) AS records,
       coalesce(sum(base_salary), 0) AS base_salary, coalesce(sum(regular_gross_paid), 0) AS regular_gross_paid,
       coalesce(sum(total_ot_paid), 0) AS total_ot_paid, coalesce(sum(ot_hours), 0) AS ot_hours,
       coalesce(sum(total_other_pay), 0) AS total_other_pay
FROM (
    FROM pay_records ANTI JOIN winning_resends USING (person, fiscal_year, agency_id)
    UNION ALL BY NAME FROM winning_resends
)
WHERE agency_id IS NOT NULL AND title_code IS NOT NULL
GROUP BY agency_id, title_code
