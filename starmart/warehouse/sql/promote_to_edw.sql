WITH winners AS (
    SELECT *, if(received_at < TIMESTAMPTZ '2021-01-01 00:00:00+00', 1, 2)::BIGINT AS batch_id
    FROM staff_list WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, row_id DESC) = 1
)
SELECT id AS employee_id, winners.last_name, winners.first_name, batch_id,
       count(record_id) AS fact_rows, coalesce(sum(regular_gross_paid), 0) AS gross_paid
FROM winners LEFT JOIN pay_records USING (id)
GROUP BY ALL
