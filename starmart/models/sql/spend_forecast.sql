WITH years AS (
    SELECT agency_id, title_code, fiscal_year, sum(paid) AS pay FROM pay_records
    WHERE agency_id IS NOT NULL AND title_code IS NOT NULL AND fiscal_year BETWEEN 2015 AND 2024 GROUP BY ALL
)
-- The ten years have the mean 2019.5, and their squared distances from it add up to 82.5.
SELECT agency_id, title_code, sum(if(fiscal_year = 2024, pay, 0)) AS last_pay,
       sum((fiscal_year - 2019.5) * pay)::DOUBLE / 82.5 AS yearly_change,
       greatest(sum(pay)::DOUBLE / 10 + (2025 - 2019.5) * yearly_change, 0) AS forecast_pay
FROM years GROUP BY agency_id, title_code
