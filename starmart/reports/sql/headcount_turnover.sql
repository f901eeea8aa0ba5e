WITH staff AS (
    SELECT DISTINCT agency_id, fiscal_year::BIGINT AS y, person FROM person_records WHERE active AND agency_id IS NOT NULL
), counts AS (
    SELECT s.agency_id, s.y, count(*) AS headcount, count(a.y) AS stayed, count(b.y) AS staying,
           bool_or(s.y - 1 IN (SELECT fiscal_year FROM payroll)) AS knows_before,
           bool_or(s.y + 1 IN (SELECT fiscal_year FROM payroll)) AS knows_after
    FROM staff s
    LEFT JOIN staff a ON a.agency_id = s.agency_id AND a.person = s.person AND a.y = s.y - 1
    LEFT JOIN staff b ON b.agency_id = s.agency_id AND b.person = s.person AND b.y = s.y + 1
    GROUP BY ALL
)
SELECT agency_id, y::INTEGER AS fiscal_year, headcount,
       CASE WHEN knows_before THEN headcount - stayed END AS joiners,
       CASE WHEN knows_after THEN headcount - staying END AS leavers,
       leavers / headcount AS turnover
FROM counts
