WITH old_entries AS (
    FROM staff_list WHERE received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id)
), old_rollup AS (
    SELECT id, min(start_date) AS start_date, any_value(work_location_borough ORDER BY record_id) AS borough
    FROM pay_records WHERE received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' GROUP BY id
)
SELECT id AS employee_id, if(o.row_id IS NULL, 'added', 'changed') AS change_kind,
       CASE WHEN o.row_id IS NOT NULL THEN concat_ws(',',
           if(o.last_name IS DISTINCT FROM n.last_name, 'last_name', NULL),
           if(o.first_name IS DISTINCT FROM n.first_name, 'first_name', NULL),
           if(o.start_date IS DISTINCT FROM n.start_date, 'agency_start_date', NULL),
           if(o.borough IS DISTINCT FROM n.borough, 'work_location_borough', NULL)) END AS changed_columns,
       n.last_name, n.first_name, n.start_date AS agency_start_date, n.borough AS work_location_borough
FROM (FROM newest_entries LEFT JOIN employee_rollup USING (id)) n
LEFT JOIN (FROM old_entries LEFT JOIN old_rollup USING (id)) o USING (id)
WHERE changed_columns IS DISTINCT FROM ''
