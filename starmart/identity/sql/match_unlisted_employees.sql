WITH unlisted AS (
    SELECT person, any_value(surname || ' ' || forename ORDER BY record_id) AS full_name
    FROM pay_records ANTI JOIN staff_list USING (id) WHERE person IS NOT NULL GROUP BY person
), listed AS (SELECT DISTINCT id, surname || ' ' || forename AS name FROM staff_list WHERE id <> '999999999'),
-- Two names are within one edit if they have the same text before and after a gap of at most one character.
gaps AS (
    SELECT name, name[:place] AS before_gap, unnest([name[place + 1:], name[place + 2:]]) AS after_gap
    FROM (SELECT name, unnest(range(length(name) + 1)) AS place
          FROM (SELECT name FROM listed UNION SELECT full_name FROM unlisted))
), matches AS (
    SELECT DISTINCT a.name AS full_name, id, (a.name <> b.name)::INTEGER AS distance
    FROM gaps a JOIN gaps b USING (before_gap, after_gap) JOIN listed ON listed.name = b.name
)
SELECT person AS employee_id, full_name, min(id) AS master_id, min(distance) AS distance, count(id) AS candidates
FROM unlisted LEFT JOIN (FROM matches QUALIFY distance = min(distance) OVER (PARTITION BY full_name)) USING (full_name)
GROUP BY person, full_name
