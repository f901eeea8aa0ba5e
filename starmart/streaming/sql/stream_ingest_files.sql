SELECT file_name, fiscal_year, count(*) AS records, coalesce(sum(regular_gross_paid), 0) AS gross_paid,
       coalesce(sum(total_ot_paid), 0) AS ot_paid
FROM good_lines WHERE uploaded = 'payroll' GROUP BY ALL
