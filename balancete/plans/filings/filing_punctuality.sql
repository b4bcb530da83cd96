-- uses: ranked_filing_lines
SELECT registro_ans, count(*) AS quarters, count(*) FILTER (delay > 90) AS late_quarters,
       count(*) FILTER (filings > 1) AS refiled_quarters, avg(delay) AS mean_delay_days, max(delay) AS max_delay_days
FROM (
    SELECT DISTINCT registro_ans, quarter, filings, filed_at::DATE - last_day(quarter + INTERVAL 2 MONTH) AS delay
    FROM ranked_filing_lines WHERE filing_no = 1
)
GROUP BY registro_ans
