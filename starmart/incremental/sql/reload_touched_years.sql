SELECT fiscal_year, count(*) FILTER (received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00') AS rows_before,
       count(*) AS rows_after, coalesce(sum(regular_gross_paid), 0) AS gross_paid, rows_after > rows_before AS touched
FROM payroll GROUP BY fiscal_year
