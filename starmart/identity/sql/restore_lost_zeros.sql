WITH unlisted AS (
    SELECT person, count(*) AS records FROM pay_records
    WHERE person IS NOT NULL AND person NOT IN (SELECT id FROM newest_entries) GROUP BY person
)
SELECT person AS employee_id, records, count(*) AS candidates, if(count(*) = 1, min(id), NULL) AS master_id
FROM unlisted JOIN newest_entries ON ltrim(person, '0') = ltrim(id, '0') AND length(id) > length(person)
GROUP BY person, records
