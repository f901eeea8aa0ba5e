SELECT fiscal_year, agency_id, title_code, count(*) AS records, count(*) FILTER (ot_hours > 0) AS ot_records,
       coalesce(sum(ot_hours), 0) AS ot_hours, coalesce(sum(total_ot_paid), 0) AS ot_paid,
       coalesce(sum(regular_gross_paid), 0) AS regular_paid,
       CASE WHEN regular_paid > 0 THEN ot_paid::DOUBLE / regular_paid::DOUBLE END AS ot_ratio,
       (sum(total_ot_paid) FILTER (ot_hours > 0 AND total_ot_paid > 0))::DOUBLE
           / (sum(ot_hours) FILTER (ot_hours > 0 AND total_ot_paid > 0))::DOUBLE AS hourly_cost
FROM payroll WHERE fiscal_year IS NOT NULL AND agency_id IS NOT NULL AND title_code IS NOT NULL
GROUP BY fiscal_year, agency_id, title_code
