SELECT record_id, p.id AS employee_id, row_id AS master_row_id, s.last_name, s.first_name
FROM pay_records p LEFT JOIN staff_list s ON p.id = s.id AND s.received_at <= p.received_at
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY s.received_at DESC, row_id DESC) = 1
