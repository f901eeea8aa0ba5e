WITH posts AS (
    SELECT agency_id, fiscal_year::BIGINT + shift AS later_year, person,
           sum(paid) FILTER (shift = 0) AS later, sum(paid) FILTER (shift = 1) AS earlier
    FROM (SELECT *, unnest([0, 1]) AS shift FROM pay_records)
    WHERE agency_id IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL
)
SELECT agency_id, try_cast(later_year AS INTEGER) AS fiscal_year, sum(earlier) AS previous_pay,
       coalesce(sum(later) FILTER (person IS NOT NULL AND earlier IS NULL), 0) AS joiner_pay,
       coalesce(sum(earlier) FILTER (person IS NOT NULL AND later IS NULL), 0) AS leaver_pay,
       coalesce(sum(later - earlier) FILTER (person IS NOT NULL), 0) AS stayer_change,
       coalesce(sum(coalesce(later, 0) - coalesce(earlier, 0)) FILTER (person IS NULL), 0) AS unidentified_change,
       sum(later) AS pay
FROM posts GROUP BY agency_id, later_year HAVING count(later) > 0 AND count(earlier) > 0
