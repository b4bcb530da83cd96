-- uses: latest_filings
SELECT quarter, count(*) AS insurers, count(*) FILTER (filings > 1) AS refiled,
       sum(lines)::BIGINT AS lines, sum(total) AS total
FROM latest_filings
GROUP BY quarter
