WITH heavy AS (
    SELECT person, fiscal_year, sum(total_ot_paid) AS overtime, sum(regular_gross_paid) AS regular,
           fiscal_year - row_number() OVER (PARTITION BY person ORDER BY fiscal_year) AS streak
    FROM person_records GROUP BY person, fiscal_year HAVING regular > 0 AND 4 * overtime > regular
)
SELECT person AS employee_id, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
       sum(overtime) AS ot_paid, sum(regular) AS regular_paid
FROM heavy GROUP BY person, streak HAVING count(*) >= 3
