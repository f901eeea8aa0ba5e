WITH texts AS (
    SELECT *, upper(regexp_replace(' ' || text || ' ', '[\s\v\x85\pZ]+', ' ', 'g')) AS plain
    FROM (
        SELECT false AS listed, 'agency' AS dimension, agency_id AS code, agency_name AS text, fiscal_year FROM payroll
        UNION ALL SELECT false, 'title', title_code, title_description, fiscal_year FROM payroll
        UNION ALL SELECT true, 'agency', agency_id, agency_name, NULL FROM agency_master
        UNION ALL SELECT true, 'title', title_code, title_description, NULL FROM title_master
    )
    WHERE text IS NOT NULL
), masters AS (SELECT dimension, code, list(text) AS exact, list(plain) AS alike FROM texts WHERE listed GROUP BY ALL)
SELECT dimension, code, text AS payroll_text, if(list_contains(alike, plain), 'format', 'different') AS kind,
       count(*) AS records, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
FROM texts JOIN masters USING (dimension, code)
WHERE NOT list_contains(exact, text)
GROUP BY ALL
