SELECT id AS employee_id, any_value(last_name ORDER BY record_id) AS last_name,
       any_value(first_name ORDER BY record_id) AS first_name, min(start_date) AS agency_start_date,
       any_value(work_location_borough ORDER BY record_id) AS work_location_borough
FROM pay_records WHERE id IS NOT NULL GROUP BY id
