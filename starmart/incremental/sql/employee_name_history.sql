WITH arrivals AS (
    FROM staff_list WHERE id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY id, received_at)
), changes AS (
    FROM arrivals
    QUALIFY [surname, forename] IS DISTINCT FROM lag([surname, forename]) OVER (PARTITION BY id ORDER BY received_at)
)
SELECT id AS employee_id, (row_number() OVER timeline)::INTEGER AS version, surname AS last_name, forename AS first_name,
       received_at AS valid_from, lead(received_at) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY id ORDER BY received_at)
