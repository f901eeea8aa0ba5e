WITH per_file AS (
    UNPIVOT (SELECT file_name, count(*) AS records, count(COLUMNS(* EXCLUDE (record_id, file_name, received_at)))
             FROM payroll GROUP BY file_name)
    ON COLUMNS(* EXCLUDE (file_name, records)) INTO NAME column_name VALUE filled
),
shares AS (
    SELECT file_name, column_name, records, (records - filled) / records AS null_share,
           sum(records - filled) OVER whole / sum(records) OVER whole AS usual_share
    FROM per_file WINDOW whole AS (PARTITION BY column_name)
)
SELECT *, coalesce((null_share - usual_share) / nullif(sqrt(usual_share * (1 - usual_share) / records), 0), 0) AS z_score,
       z_score > 5 AS drifted
FROM shares
