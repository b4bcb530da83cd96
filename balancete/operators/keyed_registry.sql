-- Today's registry rows with stripped keys.
SELECT * REPLACE (regexp_replace(registro_ans, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS registro_ans)
FROM registry_rows
