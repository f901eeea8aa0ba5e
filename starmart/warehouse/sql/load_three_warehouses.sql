WITH star (table_name, row_count, ot_hours, total_ot_paid) AS (
    SELECT 'fact_payroll', count(*), coalesce(sum(ot_hours), 0), coalesce(sum(total_ot_paid), 0) FROM payroll
    UNION ALL
    SELECT 'payroll_aggregate', count(*), coalesce(sum(ot_hours), 0), coalesce(sum(total_ot_paid), 0)
    FROM agency_title_sums
    UNION ALL SELECT 'dim_employee', count(*), NULL, NULL FROM employee_master
    UNION ALL SELECT 'dim_agency', count(*), NULL, NULL FROM agency_master
    UNION ALL SELECT 'dim_title', count(*), NULL, NULL FROM title_master
), loads AS (
    SELECT *, unnest([1, 2]) AS run_no FROM (SELECT *, unnest(['replace', 'by_name', 'by_position']) AS target FROM star)
)
SELECT run_no, target, table_name, row_count AS rows_loaded, copies * row_count AS rows_held,
       copies * ot_hours AS ot_hours, copies * total_ot_paid AS total_ot_paid
FROM (SELECT *, if(target = 'replace', 1, run_no) AS copies FROM loads)
