SELECT id AS employee_id, last_name, first_name, start_date AS agency_start_date, borough AS work_location_borough
FROM newest_entries LEFT JOIN employee_rollup USING (id)
