SELECT agency_id, title_code, agency_name, title_description, s.* EXCLUDE (agency_id, title_code, paid),
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY agency_id), 0)::DOUBLE AS pay_share
FROM (SELECT *, regular_gross_paid + total_ot_paid + total_other_pay AS paid FROM agency_title_sums) s
LEFT JOIN agency_names USING (agency_id)
LEFT JOIN title_names USING (title_code)
