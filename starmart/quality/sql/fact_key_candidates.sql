WITH candidates AS (
    SELECT unnest(['payroll_number', 'employee_year', 'employee_year_agency', 'employee_year_agency_title']) AS candidate,
           unnest([1, 2, 3, 4]) AS width
), key_values AS (
    SELECT len(parts) AS width, list_count(parts) = len(parts) AS complete, count(*) AS n
    FROM (
        SELECT unnest([[payroll_number::VARCHAR], whole[:2], whole[:3], whole]) AS parts
        FROM (SELECT *, [id, fiscal_year::VARCHAR, agency_id::VARCHAR, title_code::VARCHAR] AS whole FROM pay_records)
    )
    GROUP BY parts
)
SELECT candidate, coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_rows,
       count(n) FILTER (complete) AS distinct_keys, count(n) FILTER (complete AND n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (complete), 0) AS largest_group, null_rows = 0 AND repeated_keys = 0 AS is_key
FROM candidates LEFT JOIN key_values USING (width)
GROUP BY candidate
