-- The terms that the checking statements share. [\s\v\x85\pZ] is Unicode white space.
WITH
start_dates AS (
    SELECT DISTINCT agency_start_date, try_strptime(agency_start_date, '%m/%d/%Y')::DATE AS start_date
    FROM payroll
    WHERE regexp_full_match(agency_start_date, '\d\d?/\d\d?/\d{4}') AND agency_start_date NOT LIKE '%/0000'
),
pay_records AS (
    SELECT *,
           nullif(regexp_replace(employee_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS id,
           nullif(id, '999999999') AS person,
           upper(nullif(regexp_replace(pay_basis, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS basis,
           upper(nullif(regexp_replace(last_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS surname,
           upper(nullif(regexp_replace(first_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS forename,
           coalesce(regular_gross_paid, 0)::DECIMAL(28, 2)
               + coalesce(total_ot_paid, 0) + coalesce(total_other_pay, 0) AS paid,
           leave_status_as_of_june30 IS DISTINCT FROM 'ENDED' AS active
    FROM payroll LEFT JOIN start_dates USING (agency_start_date)
),
person_records AS (FROM pay_records WHERE person IS NOT NULL AND fiscal_year IS NOT NULL),
rated_records AS (
    FROM pay_records
    WHERE base_salary > 0 AND fiscal_year IS NOT NULL AND title_code IS NOT NULL AND basis IS NOT NULL
),
main_records AS (
    FROM person_records
    QUALIFY row_number() OVER (PARTITION BY person, fiscal_year ORDER BY regular_gross_paid DESC NULLS LAST, record_id) = 1
),
staff_list AS (
    SELECT *,
           nullif(regexp_replace(employee_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS id,
           upper(nullif(regexp_replace(last_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS surname,
           upper(nullif(regexp_replace(first_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS forename
    FROM employee_master
),
newest_entries AS (FROM staff_list WHERE id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY id)),
employee_rollup AS (
    SELECT id, min(start_date) AS start_date,
           first(work_location_borough ORDER BY record_id) FILTER (work_location_borough IS NOT NULL) AS borough
    FROM pay_records WHERE id IS NOT NULL GROUP BY id
),
agency_names AS (SELECT agency_id, min(agency_name) AS agency_name FROM agency_master GROUP BY ALL),
title_names AS (SELECT title_code, min(title_description) AS title_description FROM title_master GROUP BY ALL),
agency_title_sums AS (
    SELECT agency_id, title_code, count(*) AS records,
           coalesce(sum(base_salary), 0) AS base_salary,
           coalesce(sum(regular_gross_paid), 0) AS regular_gross_paid,
           coalesce(sum(total_ot_paid), 0) AS total_ot_paid,
           coalesce(sum(ot_hours), 0) AS ot_hours,
           coalesce(sum(total_other_pay), 0) AS total_other_pay
    FROM payroll WHERE agency_id IS NOT NULL AND title_code IS NOT NULL GROUP BY agency_id, title_code
),
resends AS (
    SELECT DISTINCT *,
           nullif(nullif(regexp_replace(employee_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), '999999999') AS person,
           coalesce(regular_gross_paid, 0)::DECIMAL(28, 2)
               + coalesce(total_ot_paid, 0) + coalesce(total_other_pay, 0) AS paid
    FROM payroll_resends
),
usable_resends AS (FROM resends WHERE person IS NOT NULL AND fiscal_year IS NOT NULL AND agency_id IS NOT NULL),
winning_resends AS (
    FROM usable_resends
    QUALIFY row_number() OVER (PARTITION BY person, fiscal_year, agency_id ORDER BY issued_at DESC, resend_id DESC) = 1
),
archived_lines AS (
    SELECT *, line_no = min(line_no) OVER file AS is_header,
           string_split(arg_min(line_text, line_no) OVER file, ',') AS headers
    FROM (SELECT 'csv_lines' AS folder, * FROM csv_lines UNION ALL SELECT 'csv_lookup_lines', * FROM csv_lookup_lines)
    WINDOW file AS (PARTITION BY folder, file_name)
),
csv_files AS (
    SELECT folder, file_name, headers,
           CASE WHEN folder = 'csv_lines' AND regexp_full_match(file_name, 'EmpMaster[^/]*\.csv') THEN 'employee'
                WHEN folder = 'csv_lines' AND regexp_full_match(file_name, 'payroll_[^/]*\.csv') THEN 'payroll'
                WHEN folder <> 'csv_lines' AND file_name = 'AgencyMaster.csv' THEN 'agency'
                WHEN folder <> 'csv_lines' AND file_name = 'TitleMaster.csv' THEN 'title' END AS handed_over,
           CASE WHEN folder = 'csv_lines' AND starts_with(file_name, 'raw_EmpMaster') THEN 'employee'
                WHEN folder = 'csv_lines' AND starts_with(file_name, 'raw_Payroll') THEN 'payroll'
                WHEN folder <> 'csv_lines' AND starts_with(file_name, 'raw_AgencyMaster') THEN 'agency'
                WHEN folder <> 'csv_lines' AND starts_with(file_name, 'raw_TitleMaster') THEN 'title' END AS uploaded
    FROM archived_lines WHERE is_header
),
null_tokens AS (
    SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '-nan', '-NaN', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS tokens
),
split_lines AS (
    SELECT archived_lines.*,
           [if(list_contains(tokens, cell), NULL, cell)
            FOR cell IN [if(text[1] = '"', replace(text[2:-2], '""', '"'), text)
                         FOR text IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]] AS cells,
           CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'broken_quotes'
                WHEN len(cells) > len(headers) THEN 'too_many_cells' END AS shape_fault
    FROM archived_lines, null_tokens WHERE NOT is_header AND line_text <> ''
),
csv_cells AS (
    SELECT folder, file_name, line_no, place, headers[place] AS header, cells[place] AS cell,
           place = list_position(headers, headers[place]) AS counts
    FROM (SELECT *, generate_subscripts(headers, 1) AS place FROM split_lines WHERE shape_fault IS NULL)
),
bad_numbers AS (
    SELECT folder, file_name, line_no, arg_min(header, place) AS bad_column
    FROM csv_cells
    WHERE counts AND cell IS NOT NULL AND CASE
        WHEN header IN ('FiscalYear', 'PayrollNumber')
            THEN NOT regexp_full_match(cell, '-?\d+(\.0+)?') OR try_cast(cell AS INTEGER) IS NULL
        WHEN header IN ('AgencyID', 'TitleCode')
            THEN NOT regexp_full_match(cell, '-?\d+(\.0+)?') OR try_cast(cell AS BIGINT) IS NULL
        WHEN header IN ('BaseSalary', 'RegularHours', 'RegularGrossPaid', 'OTHours', 'TotalOTPaid', 'TotalOtherPay')
            THEN NOT regexp_full_match(cell, '-?0*\d{1,16}(\.\d\d?0*)?') END
    GROUP BY ALL
),
good_lines AS (
    SELECT folder, file_name, line_no, handed_over, uploaded,
           try_cast(cells[list_position(headers, 'FiscalYear')] AS INTEGER) AS fiscal_year,
           try_cast(cells[list_position(headers, 'PayrollNumber')] AS INTEGER) AS payroll_number,
           try_cast(cells[list_position(headers, 'AgencyID')] AS BIGINT) AS agency_id,
           cells[list_position(headers, 'AgencyName')] AS agency_name,
           cells[list_position(headers, 'EmployeeID')] AS employee_id,
           cells[list_position(headers, 'LastName')] AS last_name,
           cells[list_position(headers, 'FirstName')] AS first_name,
           cells[list_position(headers, 'AgencyStartDate')] AS agency_start_date,
           cells[list_position(headers, 'WorkLocationBorough')] AS work_location_borough,
           try_cast(cells[list_position(headers, 'TitleCode')] AS BIGINT) AS title_code,
           cells[list_position(headers, 'TitleDescription')] AS title_description,
           cells[list_position(headers, 'LeaveStatusasofJune30')] AS leave_status_as_of_june30,
           try_cast(cells[list_position(headers, 'BaseSalary')] AS DECIMAL(18, 2)) AS base_salary,
           cells[list_position(headers, 'PayBasis')] AS pay_basis,
           try_cast(cells[list_position(headers, 'RegularHours')] AS DECIMAL(18, 2)) AS regular_hours,
           try_cast(cells[list_position(headers, 'RegularGrossPaid')] AS DECIMAL(18, 2)) AS regular_gross_paid,
           try_cast(cells[list_position(headers, 'OTHours')] AS DECIMAL(18, 2)) AS ot_hours,
           try_cast(cells[list_position(headers, 'TotalOTPaid')] AS DECIMAL(18, 2)) AS total_ot_paid,
           try_cast(cells[list_position(headers, 'TotalOtherPay')] AS DECIMAL(18, 2)) AS total_other_pay,
           cells[list_position(headers, 'PayPeriod')] AS pay_period
    FROM split_lines
    JOIN (SELECT * EXCLUDE headers FROM csv_files) USING (folder, file_name)
    ANTI JOIN bad_numbers USING (folder, file_name, line_no)
    WHERE shape_fault IS NULL
)
