SELECT id AS employee_id, any_value(last_name ORDER BY received_at DESC, row_id DESC) AS last_name,
       any_value(first_name ORDER BY received_at DESC, row_id DESC) AS first_name,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM staff_list WHERE id IS NOT NULL GROUP BY id
