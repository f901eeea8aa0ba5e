FROM (
    SELECT person AS employee_id, fiscal_year, record_id, received_at,
           sum(ot_hours) OVER (PARTITION BY person, fiscal_year ORDER BY received_at, record_id) AS running_hours
    FROM person_records
)
WHERE running_hours > 1000
QUALIFY row_number() OVER (PARTITION BY employee_id, fiscal_year ORDER BY received_at, record_id) = 1
