SELECT (3 - grouping(fiscal_year) - grouping(agency_id) - grouping(title_code))::INTEGER AS level,
       fiscal_year, agency_id, title_code, count(*) AS records, count(DISTINCT person) AS people,
       coalesce(sum(paid), 0) AS pay
FROM pay_records GROUP BY ROLLUP (fiscal_year, agency_id, title_code)
