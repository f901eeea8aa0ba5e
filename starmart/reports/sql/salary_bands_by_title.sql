SELECT fiscal_year, title_code, basis AS pay_basis, count(*) AS records, min(base_salary) AS min_rate,
       quantile_cont(base_salary::DOUBLE, 0.25) AS lower_quartile, quantile_cont(base_salary::DOUBLE, 0.5) AS median_rate,
       quantile_cont(base_salary::DOUBLE, 0.75) AS upper_quartile, max(base_salary) AS max_rate
FROM rated_records GROUP BY fiscal_year, title_code, basis
