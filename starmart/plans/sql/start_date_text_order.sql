WITH employees AS (
    SELECT id AS employee_id, count(DISTINCT (agency_start_date, work_location_borough)) AS variants,
           min(agency_start_date) AS start_text, min(start_date) AS start_date
    FROM pay_records WHERE id IS NOT NULL GROUP BY id
)
SELECT e.*, e.start_date IS NOT NULL AND e.start_date IS DISTINCT FROM d.start_date AS differs
FROM employees e LEFT JOIN start_dates d ON start_text = agency_start_date
