-- The counts and the floors. The verdict depends on a fitted model and is left out.
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), positions AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT serial, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS content
    FROM positions WINDOW w AS (PARTITION BY serial ORDER BY place)
), repeated AS (
    SELECT serial, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY serial, content) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS words_covered
    FROM repeated, range(3) AS steps(step) GROUP BY serial
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (serial)
