-- uses: typed_lines
WITH filings AS (
    SELECT registro_ans, quarter, source_file, max(published_at) AS filed_at, coalesce(sum(valor), 0) AS total
    FROM (SELECT DISTINCT * FROM typed_lines WHERE registro_ans != '' AND quarter IS NOT NULL)
    GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(filed_at)), max(filed_at), INTERVAL 1 MONTH))::DATE
           AS as_of_month
    FROM filings
), known AS (
    SELECT quarter, as_of_month, last(total ORDER BY filed_at, source_file) AS now,
           last(total ORDER BY filed_at, source_file) FILTER (filed_at < as_of_month) AS before
    FROM filings JOIN months ON filed_at < as_of_month + INTERVAL 1 MONTH
    GROUP BY quarter, as_of_month, registro_ans
)
SELECT quarter, as_of_month, count(*) AS insurers, sum(now)::DECIMAL(20, 2) AS total,
       coalesce(sum(now) FILTER (before IS NULL), 0)::DECIMAL(20, 2) AS added,
       coalesce(sum(now - before), 0)::DECIMAL(20, 2) AS restated
FROM known
GROUP BY ALL
