WITH start_texts AS (SELECT id, min(agency_start_date) AS start_text FROM pay_records GROUP BY id),
employees AS (
    SELECT id AS EmployeeID, last_name AS LastName, first_name AS FirstName,
           start_text AS AgencyStartDate, borough AS WorkLocationBorough
    FROM staff_list LEFT JOIN start_texts USING (id) LEFT JOIN employee_rollup USING (id)
)
SELECT if(list_contains(tokens, COLUMNS(employees.*)), NULL, COLUMNS(employees.*)) FROM employees, null_tokens
