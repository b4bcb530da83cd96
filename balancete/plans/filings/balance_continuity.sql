-- uses: ranked_filing_lines
WITH accounts AS (
    SELECT registro_ans, quarter, conta, sum(opening) AS opening, sum(valor) AS closing
    FROM ranked_filing_lines WHERE filing_no = filings AND conta <> '' GROUP BY ALL
)
SELECT b.registro_ans, b.quarter, b.conta, a.closing AS previous_closing, b.opening, b.opening - a.closing AS difference
FROM accounts a
JOIN accounts b ON a.registro_ans = b.registro_ans AND a.conta = b.conta AND a.quarter + INTERVAL 3 MONTH = b.quarter
WHERE b.opening <> a.closing
