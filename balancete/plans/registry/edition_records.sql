-- uses: edition_calendar
-- The last row of each key in each edition.
WITH keyed AS (
    SELECT * REPLACE (regexp_replace(registro_ans, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS registro_ans)
    FROM registry_editions
)
SELECT *
FROM keyed JOIN edition_calendar USING (edition_date)
WHERE registro_ans <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY edition_date, registro_ans)
