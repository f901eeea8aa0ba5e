WITH titles AS (
    SELECT fiscal_year, agency_id, title_code, sum(paid) AS pay FROM pay_records
    WHERE fiscal_year IS NOT NULL AND agency_id IS NOT NULL AND title_code IS NOT NULL GROUP BY ALL HAVING pay > 0
), ranked AS (
    SELECT *, row_number() OVER by_cost AS place, sum(pay) OVER by_cost AS so_far,
           sum(pay) OVER (PARTITION BY fiscal_year, agency_id) AS whole
    FROM titles WINDOW by_cost AS (PARTITION BY fiscal_year, agency_id ORDER BY pay DESC, title_code)
)
SELECT fiscal_year, agency_id, title_code, place::INTEGER AS position, pay, so_far::DOUBLE / whole::DOUBLE AS cumulative_share
FROM ranked QUALIFY place <= min(place) FILTER (5 * so_far >= 4 * whole) OVER (PARTITION BY fiscal_year, agency_id)
