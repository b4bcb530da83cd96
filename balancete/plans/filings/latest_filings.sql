-- uses: ranked_filing_lines
SELECT registro_ans, quarter, filings, source_file, count(*) AS lines, sum(valor) AS total
FROM ranked_filing_lines
WHERE filing_no = filings
GROUP BY ALL
