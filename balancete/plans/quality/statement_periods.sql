-- uses: typed_lines
WITH shaped AS (
    SELECT source_file, quarter, trim(data_txt, ' ') AS spelled FROM typed_lines
), dated AS (
    SELECT source_file, quarter, CASE regexp_replace(spelled, '[0-9]', '9', 'g')
        WHEN '9999-99-99' THEN try_strptime(spelled, '%Y-%m-%d')
        WHEN '99/99/9999' THEN try_strptime(spelled, '%d/%m/%Y')
        WHEN '9999/99/99' THEN try_strptime(spelled, '%Y/%m/%d')
        WHEN '9999-99-99 99:99:99' THEN try_strptime(spelled, '%Y-%m-%d %H:%M:%S')
    END::DATE AS own_date
    FROM shaped
)
SELECT source_file, own_date, quarter, CASE
    WHEN own_date IS NULL OR quarter IS NULL THEN 'unknown'
    WHEN own_date < quarter THEN 'earlier'
    WHEN own_date < quarter + INTERVAL 3 MONTH THEN 'within'
    ELSE 'later'
END AS verdict, count(*) AS lines
FROM dated
GROUP BY ALL
