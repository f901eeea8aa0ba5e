WITH amounts AS (
    UNPIVOT (SELECT agency_id, title_code, base_salary, regular_gross_paid, total_ot_paid, ot_hours, total_other_pay
             FROM payroll)
    ON COLUMNS(* EXCLUDE (agency_id, title_code)) INTO NAME measure VALUE amount
)
SELECT measure, coalesce(sum(amount), 0) AS fact_total,
       coalesce(sum(amount) FILTER (agency_id IS NOT NULL AND title_code IS NOT NULL), 0) AS aggregate_total,
       coalesce(sum(amount) FILTER (agency_id IS NULL), 0) AS no_agency_total,
       coalesce(sum(amount) FILTER (agency_id IS NOT NULL AND title_code IS NULL), 0) AS no_title_total
FROM (SELECT unnest(['base_salary', 'regular_gross_paid', 'total_ot_paid', 'ot_hours', 'total_other_pay']) AS measure)
LEFT JOIN amounts USING (measure)
GROUP BY measure
