WITH served AS (
    SELECT *, fiscal_year - year(start_date) - (strftime(start_date, '%m-%d') > '06-30')::INTEGER AS tenure
    FROM pay_records WHERE agency_id IS NOT NULL
)
SELECT agency_id, CASE WHEN tenure >= 0 THEN (tenure // 5 * 5)::INTEGER END AS tenure_band, count(*) AS records,
       sum(paid) AS pay, coalesce(sum(ot_hours), 0) AS ot_hours, avg(paid) AS mean_pay
FROM served GROUP BY ALL
