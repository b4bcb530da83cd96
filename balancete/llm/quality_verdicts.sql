WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), opened AS (
    SELECT *, len(passage) = 8 AND count(*) OVER (PARTITION BY row_no, passage) > 1 AS opens_repeat FROM placed
), covered AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS repeats FROM opened
), counted AS (
    SELECT row_no, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (repeats) AS n_repeat_words,
           count(*) FILTER (word = passage[2]) AS n_echo_words,
           count(*) FILTER (regexp_matches(word, '\p{L}')) AS n_lettered_words
    FROM texts LEFT JOIN covered USING (row_no)
    GROUP BY row_no
)
SELECT doc_id, n_words, word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 5 * len(regexp_extract_all(body, '\p{Lu}')) <= 2 * word_chars
           AND 10 * n_echo_words <= 3 * n_words
           AND 10 * n_lettered_words >= 6 * n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * n_dup_lines <= len(lines) AS kept
FROM texts JOIN counted USING (row_no)
