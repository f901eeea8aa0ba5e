WITH years AS (
    SELECT person, agency_id, fiscal_year, sum(paid) AS pay,
           fiscal_year::BIGINT - lag(fiscal_year) OVER (PARTITION BY person, agency_id ORDER BY fiscal_year) - 1 AS gap
    FROM person_records WHERE agency_id IS NOT NULL GROUP BY person, agency_id, fiscal_year
)
SELECT person AS employee_id, agency_id, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year, sum(pay) AS pay,
       try_cast(nullif(max(gap), 0) AS INTEGER) AS gap_years
FROM (SELECT *, count(nullif(gap, 0)) OVER (PARTITION BY person, agency_id ORDER BY fiscal_year) AS spell FROM years)
GROUP BY person, agency_id, spell
