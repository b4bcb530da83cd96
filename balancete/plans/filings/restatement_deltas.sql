-- uses: ranked_filing_lines
SELECT registro_ans, quarter, conta,
       sum(valor) FILTER (filing_no = 1) AS first_amount, sum(valor) FILTER (filing_no = filings) AS last_amount,
       coalesce(last_amount, 0) - coalesce(first_amount, 0) AS delta
FROM ranked_filing_lines
WHERE conta <> ''
GROUP BY registro_ans, quarter, conta
HAVING first_amount IS DISTINCT FROM last_amount
