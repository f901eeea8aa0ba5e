SELECT record_id, fiscal_year, agency_id, a.agency_name, title_code, t.title_description,
       id AS employee_id, e.last_name, e.first_name, paid AS pay
FROM pay_records
LEFT JOIN agency_names a USING (agency_id)
LEFT JOIN title_names t USING (title_code)
LEFT JOIN newest_entries e USING (id)
