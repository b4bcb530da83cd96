-- uses: typed_lines
-- Each line of a filing once, with the filing's place among those of its insurer and quarter.
WITH once AS (
    SELECT DISTINCT * FROM typed_lines WHERE registro_ans <> '' AND quarter IS NOT NULL
), timed AS (
    SELECT *, max(published_at) OVER (PARTITION BY registro_ans, source_file) AS filed_at FROM once
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY registro_ans, quarter ORDER BY filed_at, source_file) AS filing_no
    FROM timed
)
SELECT * REPLACE (coalesce(valor, 0) AS valor, coalesce(opening, 0) AS opening),
       max(filing_no) OVER (PARTITION BY registro_ans, quarter) AS filings
FROM ranked
