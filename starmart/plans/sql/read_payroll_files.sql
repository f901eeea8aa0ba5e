SELECT * EXCLUDE (folder, handed_over, uploaded, pay_period) FROM good_lines WHERE 'payroll' IN (handed_over, uploaded)
