WITH ranked AS (
    SELECT fiscal_year, agency_id, person, sum(paid) AS pay,
           row_number() OVER (PARTITION BY fiscal_year, agency_id ORDER BY sum(paid) DESC, person) AS place
    FROM person_records WHERE agency_id IS NOT NULL GROUP BY fiscal_year, agency_id, person
)
SELECT fiscal_year, agency_id, place::INTEGER AS position, person AS employee_id, pay, last_name, first_name
FROM ranked LEFT JOIN newest_entries ON person = id WHERE place <= 10
