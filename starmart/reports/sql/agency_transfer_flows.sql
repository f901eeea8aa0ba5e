SELECT b.fiscal_year, a.agency_id AS from_agency, b.agency_id AS to_agency, count(*) AS people,
       sum(a.paid) AS pay_before, sum(b.paid) AS pay_after
FROM main_records a JOIN main_records b ON a.person = b.person AND a.fiscal_year::BIGINT + 1 = b.fiscal_year
WHERE a.agency_id <> b.agency_id
GROUP BY ALL
