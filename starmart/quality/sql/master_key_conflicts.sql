WITH master_keys (dimension, key_value, row_count, versions) AS (
    SELECT 'employee', id, count(*), count(DISTINCT [last_name, first_name]) FROM staff_list GROUP BY ALL
    UNION ALL SELECT 'agency', agency_id::VARCHAR, count(*), count(DISTINCT [agency_name]) FROM agency_master GROUP BY ALL
    UNION ALL
    SELECT 'title', title_code::VARCHAR, count(*), count(DISTINCT [title_description]) FROM title_master GROUP BY ALL
)
FROM master_keys WHERE row_count > 1 OR key_value IS NULL
