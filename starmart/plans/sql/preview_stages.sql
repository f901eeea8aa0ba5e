WITH stages (stage, place, employee_id, agency_start_date, work_location_borough) AS (
    SELECT 'payroll', row_number() OVER (ORDER BY record_id), id, agency_start_date, work_location_borough
    FROM pay_records
    UNION ALL
    SELECT 'distinct', row_number() OVER (ORDER BY min(record_id)), id, agency_start_date, work_location_borough
    FROM pay_records GROUP BY id, agency_start_date, work_location_borough
    UNION ALL
    SELECT 'rollup', row_number() OVER (ORDER BY id), id, min(agency_start_date),
           any_value(work_location_borough ORDER BY record_id)
    FROM pay_records WHERE id IS NOT NULL GROUP BY id
)
SELECT stage, place::INTEGER AS position, employee_id, agency_start_date, work_location_borough
FROM stages WHERE place <= 5
