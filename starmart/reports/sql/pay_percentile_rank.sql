SELECT person AS employee_id, fiscal_year, sum(paid) AS pay,
       rank() OVER (PARTITION BY fiscal_year ORDER BY sum(paid) DESC) AS pay_rank,
       cume_dist() OVER (PARTITION BY fiscal_year ORDER BY sum(paid)) AS percentile
FROM person_records GROUP BY person, fiscal_year
