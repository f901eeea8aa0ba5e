WITH own AS (
    SELECT fiscal_year, title_code, basis, agency_id, count(*) AS records, avg(base_salary) AS mean_rate
    FROM rated_records GROUP BY ALL
)
SELECT fiscal_year, title_code, basis AS pay_basis, own.agency_id, records, mean_rate, count(*) AS other_records,
       avg(base_salary) AS other_mean_rate, mean_rate / avg(base_salary) AS rate_ratio
FROM own JOIN rated_records other USING (fiscal_year, title_code, basis)
WHERE own.agency_id <> other.agency_id
GROUP BY fiscal_year, title_code, basis, own.agency_id, records, mean_rate
