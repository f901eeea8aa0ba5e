WITH used AS (
    SELECT dimension, key_value, count(*) AS records, sum(paid) AS pay
    FROM (SELECT unnest(['employee', 'agency', 'title']) AS dimension,
                 unnest([id, agency_id::VARCHAR, title_code::VARCHAR]) AS key_value, paid FROM pay_records)
    GROUP BY ALL
), listed (dimension, key_value) AS (
    SELECT 'employee', id FROM staff_list
    UNION SELECT 'agency', agency_id::VARCHAR FROM agency_master
    UNION SELECT 'title', title_code::VARCHAR FROM title_master
)
SELECT dimension, key_value, if(key_value IS NULL, 'no_key', 'orphan') AS problem, records, pay
FROM used ANTI JOIN listed USING (dimension, key_value)
UNION ALL
SELECT dimension, key_value, 'unused', 0, 0 FROM listed ANTI JOIN used USING (dimension, key_value)
WHERE key_value IS NOT NULL
