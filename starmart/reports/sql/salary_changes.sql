SELECT b.person AS employee_id, b.fiscal_year, a.base_salary AS previous_rate, b.base_salary AS rate,
       b.base_salary::DOUBLE / a.base_salary::DOUBLE AS rate_ratio,
       a.title_code IS DISTINCT FROM b.title_code AS title_changed,
       a.agency_id IS DISTINCT FROM b.agency_id AS agency_changed
FROM main_records a JOIN main_records b ON a.person = b.person AND a.fiscal_year::BIGINT + 1 = b.fiscal_year
WHERE a.base_salary > 0 AND b.base_salary > 0 AND a.basis = b.basis
