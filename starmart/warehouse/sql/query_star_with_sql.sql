WITH staff AS (
    SELECT agency_id, title_code, count(DISTINCT p.id) AS employees, count(DISTINCT e.id) AS listed_employees,
           count(DISTINCT p.id) FILTER (ot_hours > 0) AS employees_with_overtime, min(e.start_date) AS earliest_start
    FROM pay_records p LEFT JOIN (FROM employee_rollup SEMI JOIN staff_list USING (id)) e ON p.id = e.id
    WHERE p.id IS NOT NULL GROUP BY ALL
)
SELECT agency_id, agency_name, title_code, title_description,
       employees, listed_employees, employees_with_overtime, earliest_start, ot_hours, total_ot_paid
FROM agency_title_sums JOIN staff USING (agency_id, title_code)
LEFT JOIN agency_names USING (agency_id) LEFT JOIN title_names USING (title_code)
