SELECT person AS employee_id, fiscal_year, count(DISTINCT agency_id)::INTEGER AS agencies,
       array_to_string(list_sort(list(DISTINCT agency_id)), ',') AS agency_ids,
       coalesce(sum(regular_hours), 0) AS regular_hours, sum(paid) AS pay
FROM person_records WHERE active AND agency_id IS NOT NULL
GROUP BY person, fiscal_year HAVING agencies > 1
