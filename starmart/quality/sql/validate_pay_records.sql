SELECT record_id, 'missing_key' AS rule FROM pay_records
WHERE fiscal_year IS NULL OR agency_id IS NULL OR title_code IS NULL OR id IS NULL
UNION ALL
SELECT record_id, 'bad_start_date' FROM pay_records WHERE agency_start_date IS NOT NULL AND start_date IS NULL
UNION ALL
SELECT record_id, 'start_after_year' FROM pay_records
WHERE year(start_date) > fiscal_year OR (year(start_date) = fiscal_year AND month(start_date) > 6)
UNION ALL
SELECT record_id, 'rate_not_positive' FROM payroll WHERE base_salary <= 0
UNION ALL
SELECT record_id, 'overtime_mismatch' FROM payroll
WHERE (ot_hours = 0 AND total_ot_paid <> 0) OR (ot_hours <> 0 AND total_ot_paid = 0)
