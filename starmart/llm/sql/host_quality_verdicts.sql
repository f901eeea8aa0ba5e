WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS place,
           unnest(list_transform(range(1, len(words) - 1), lambda first: words[first:first + 2])) AS three
    FROM texts
), covered AS (
    SELECT row_no, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1)
), measures AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM covered WHERE covered.row_no = texts.row_no) AS n_repeat_words
    FROM texts
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 5 * n_words
               OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS any_failed
    FROM measures
), hosts AS (
    SELECT source, count(*) AS n_docs, count_if(any_failed) AS n_failed
    FROM judged WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(n_failed / n_docs) AS mean, var_samp(n_failed / n_docs) AS spread, avg(1 / n_docs) AS chance FROM hosts
), prior AS (
    SELECT mean, if(spread > 0 AND chance < 1, (spread / (mean * (1 - mean)) - chance) / (1 - chance), 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 10000), 10000) AS strength
    FROM moments
), verdicts AS (
    SELECT source, (n_failed + mean * strength) / (n_docs + strength) AS host_rate,
           host_rate <= greatest(0.5, mean) + 1e-12 AS host_kept
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_kept, true) AS kept, host_rate, host_kept
FROM judged LEFT JOIN verdicts USING (source)
