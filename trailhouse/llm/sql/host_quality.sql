WITH parsed AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM placed
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps (step)
    GROUP BY doc_id
), findings AS (
    SELECT doc_id, host, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS repeated,
           n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * n_lines AS rule_failed
    FROM parsed LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS size, count(*) FILTER (rule_failed) AS failures FROM findings GROUP BY host
), moments AS (
    SELECT avg(failures / size) AS mean, var_samp(failures / size) AS variance, avg(1 / size) AS sampling FROM hosts
), prior AS (
    SELECT mean, variance / nullif(mean * (1 - mean), 0) - sampling AS excess,
           CASE WHEN excess > 0 THEN greatest(2, least((1 - sampling) / excess - 1, 1000)) ELSE 1000 END AS strength
    FROM moments
), rates AS (
    SELECT host, (failures + mean * strength) / (size + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
       NOT base_failed AND host_failure_rate <= 0.5 AS kept, n_lines, rule_failed, f.host, host_failure_rate
FROM findings f JOIN rates r ON f.host IS NOT DISTINCT FROM r.host
