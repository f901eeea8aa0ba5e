WITH delivered AS (
    SELECT person, fiscal_year, agency_id, sum(paid) AS old_pay
    FROM person_records WHERE agency_id IS NOT NULL GROUP BY ALL
)
SELECT agency_id, fiscal_year, count(old_pay) AS delivered,
       count(*) FILTER (old_pay IS NOT NULL AND paid IS NOT NULL) AS corrected,
       count(*) FILTER (old_pay IS NULL) AS forgotten,
       count(paid) / count(*) AS error_rate,
       coalesce(sum(paid - coalesce(old_pay, 0)), 0) AS pay_change
FROM delivered FULL JOIN winning_resends USING (person, fiscal_year, agency_id)
GROUP BY ALL
