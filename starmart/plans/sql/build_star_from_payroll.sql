SELECT agency_id, title_code, agency_name, title_description,
       base_salary AS total_base_salary, ot_hours AS total_ot_hours, total_ot_paid, total_other_pay
FROM agency_title_sums
JOIN (SELECT agency_id, any_value(agency_name ORDER BY record_id) AS agency_name FROM payroll GROUP BY ALL)
    USING (agency_id)
JOIN (SELECT title_code, any_value(title_description ORDER BY record_id) AS title_description FROM payroll GROUP BY ALL)
    USING (title_code)
