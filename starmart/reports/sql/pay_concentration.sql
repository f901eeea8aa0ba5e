WITH persons AS (
    SELECT fiscal_year, agency_id, sum(paid) AS pay FROM person_records WHERE agency_id IS NOT NULL
    GROUP BY fiscal_year, agency_id, person HAVING pay > 0
), pairs AS (
    SELECT fiscal_year, agency_id, sum(abs(a.pay - b.pay)) AS differences
    FROM persons a JOIN persons b USING (fiscal_year, agency_id) GROUP BY ALL
)
SELECT fiscal_year, agency_id, count(*) AS people, differences::DOUBLE / (2 * people * sum(pay)::DOUBLE) AS gini,
       list_sum(list(pay ORDER BY pay DESC)[:(people + 9) // 10])::DOUBLE / sum(pay)::DOUBLE AS top_tenth_share
FROM persons JOIN pairs USING (fiscal_year, agency_id)
GROUP BY fiscal_year, agency_id, differences
