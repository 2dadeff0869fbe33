-- The measures of each whole text that do not depend on the line rules.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, wording) AS copies
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS wording
        FROM split
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_repeat_words
    FROM windows, range(3) AS shifts(shift) WHERE copies > 1 GROUP BY doc_id
), repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN repeated_lines USING (doc_id)
