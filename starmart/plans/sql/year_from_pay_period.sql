SELECT fiscal_year,
       CASE WHEN regexp_full_match(pay_period, '\d\d?/\d\d?/\d{4}')
           THEN nullif(year(try_strptime(pay_period, '%m/%d/%Y')), 0)::INTEGER END AS derived_year,
       count(*) AS records, coalesce(sum(regular_gross_paid), 0) AS gross_paid
FROM good_lines WHERE 'payroll' IN (handed_over, uploaded)
GROUP BY ALL
