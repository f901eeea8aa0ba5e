WITH staged AS (
    SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN 1
                   WHEN received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 2 ELSE 3 END::BIGINT AS batch_id
    FROM staff_list WHERE id IS NOT NULL
), restored AS (
    FROM staged WHERE batch_id <= 2 QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, row_id DESC) = 1
), paid AS (
    SELECT id, record_id, regular_gross_paid, received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' AS stays
    FROM pay_records
)
SELECT id AS employee_id, batch_before, batch_id AS batch_after, last_name, first_name,
       count(record_id) AS rows_before, count(record_id) FILTER (stays) AS rows_after,
       coalesce(sum(regular_gross_paid), 0) AS gross_before,
       coalesce(sum(regular_gross_paid) FILTER (stays), 0) AS gross_after
FROM (SELECT id, max(batch_id) AS batch_before FROM staged GROUP BY id)
LEFT JOIN restored USING (id) LEFT JOIN paid USING (id)
GROUP BY ALL
