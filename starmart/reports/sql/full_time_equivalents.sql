WITH rated AS (
    SELECT *, if(base_salary > 0 AND regular_hours > 0, base_salary::DOUBLE, NULL)
                  * CASE basis WHEN 'YEARLY' THEN 1 WHEN 'DAILY' THEN 261 WHEN 'HOURLY' THEN 2088 END AS yearly_rate
    FROM pay_records WHERE agency_id IS NOT NULL AND fiscal_year IS NOT NULL
)
SELECT agency_id, fiscal_year, count(*) AS records, sum(paid) AS pay,
       coalesce(sum(regular_hours), 0) / 2088 AS full_time_years,
       if(sum(regular_hours) > 0, sum(paid) / (sum(regular_hours) / 2088), NULL) AS pay_per_full_time_year,
       sum(yearly_rate * regular_hours) / sum(regular_hours) FILTER (yearly_rate IS NOT NULL) AS mean_yearly_rate
FROM rated GROUP BY agency_id, fiscal_year
