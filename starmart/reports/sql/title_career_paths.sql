WITH RECURSIVE steps AS (
    SELECT a.title_code AS here, b.title_code AS there
    FROM main_records a JOIN main_records b ON a.person = b.person AND a.fiscal_year::BIGINT + 1 = b.fiscal_year
    WHERE a.title_code <> b.title_code GROUP BY ALL HAVING count(DISTINCT a.person) >= 2
), search (from_title, frontier, seen, moves) AS (
    SELECT DISTINCT here, [here], [here], 0 FROM steps
    UNION ALL
    SELECT from_title, list(DISTINCT there), seen || list(DISTINCT there), moves + 1
    FROM (SELECT *, unnest(frontier) AS here FROM search) JOIN steps USING (here)
    WHERE NOT list_contains(seen, there) GROUP BY from_title, seen, moves
)
SELECT from_title, unnest(frontier) AS to_title, moves FROM search WHERE moves > 0
