WITH RECURSIVE signatures AS (SELECT DISTINCT person, surname, forename, start_date FROM pay_records WHERE person IS NOT NULL),
links AS (
    SELECT DISTINCT a.person AS here, b.person AS there
    FROM signatures a JOIN signatures b USING (surname, forename, start_date)
), reached (person, other) AS (
    SELECT person, person FROM signatures
    UNION SELECT person, there FROM reached JOIN links ON other = here
)
SELECT person AS employee_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY person
