WITH cohorts AS (
    SELECT person, year(min(start_date))::INTEGER AS start_year,
           count(*) OVER (PARTITION BY year(min(start_date))) AS cohort_size
    FROM pay_records WHERE person IS NOT NULL GROUP BY person
)
SELECT start_year, fiscal_year, cohort_size, count(DISTINCT person) AS active_people,
       active_people / cohort_size AS retention
FROM cohorts JOIN person_records USING (person) WHERE active AND fiscal_year >= start_year
GROUP BY start_year, fiscal_year, cohort_size
