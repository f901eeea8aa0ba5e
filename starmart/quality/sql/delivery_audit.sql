WITH main_years AS (
    SELECT file_name, fiscal_year AS main_year FROM payroll WHERE fiscal_year IS NOT NULL GROUP BY file_name, fiscal_year
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, fiscal_year DESC) = 1
)
SELECT file_name, count(*) AS records, main_year,
       count(*) FILTER (fiscal_year <> main_year) AS other_year_records,
       count(*) FILTER (fiscal_year IS NULL) AS no_year_records,
       make_timestamp(epoch_us(min(received_at)))::DATE AS received_on,
       CASE WHEN main_year BETWEEN 1900 AND 9999
           THEN (received_on - make_date(main_year, 6, 30))::INTEGER END AS days_after_close
FROM payroll LEFT JOIN main_years USING (file_name)
GROUP BY file_name, main_year
