WITH files AS (
    SELECT *, ['FiscalYear', 'PayrollNumber', 'AgencyID', 'AgencyName', 'EmployeeID', 'LastName', 'FirstName',
               'AgencyStartDate', 'WorkLocationBorough', 'TitleCode', 'TitleDescription', 'LeaveStatusasofJune30',
               'BaseSalary', 'PayBasis', 'RegularHours', 'RegularGrossPaid', 'OTHours', 'TotalOTPaid',
               'TotalOtherPay'] AS expected
    FROM csv_files WHERE 'payroll' IN (handed_over, uploaded)
)
SELECT file_name,
       (SELECT count(*) FROM split_lines l WHERE l.folder = f.folder AND l.file_name = f.file_name) AS data_lines,
       array_to_string(list_sort([name FOR name IN expected IF name NOT IN headers]), ',') AS missing_columns,
       array_to_string(list_sort(list_distinct([name FOR name IN headers IF name NOT IN expected])), ',') AS extra_columns,
       places <> list_sort(places) AS reordered
FROM (SELECT *, [list_position(headers, name) FOR name IN expected IF name IN headers] AS places FROM files) f
