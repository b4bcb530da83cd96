-- uses: typed_lines
WITH everything AS (
    SELECT source_file, count(*) AS lines, count(DISTINCT line_no) AS numbers, sum(if(valor > 0, valor, 0)) AS gross
    FROM typed_lines GROUP BY ALL
), once AS (
    SELECT source_file, count(*) AS contents, sum(if(valor > 0, valor, 0)) AS net
    FROM (SELECT DISTINCT * EXCLUDE (line_no, published_at) FROM typed_lines) GROUP BY ALL
)
SELECT source_file, lines, lines - numbers AS redelivered, numbers - contents AS reentered, gross - net AS overstated
FROM everything JOIN once USING (source_file)
