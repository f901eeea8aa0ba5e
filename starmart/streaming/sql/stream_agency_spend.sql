SELECT agency_id, fiscal_year, a.agency_name, count(*) AS records,
       coalesce(sum(base_salary), 0) AS base_salary, coalesce(sum(regular_gross_paid), 0) AS regular_gross_paid,
       coalesce(sum(total_ot_paid), 0) AS total_ot_paid, coalesce(sum(ot_hours), 0) AS ot_hours,
       coalesce(sum(total_other_pay), 0) AS total_other_pay, max(received_at) AS last_received
FROM payroll LEFT JOIN agency_names a USING (agency_id)
WHERE agency_id IS NOT NULL AND fiscal_year IS NOT NULL
GROUP BY agency_id, fiscal_year, a.agency_name
