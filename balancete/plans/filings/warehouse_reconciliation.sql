-- uses: ranked_filing_lines
WITH filed AS (
    SELECT registro_ans, quarter, source_file, sum(if(valor > 0, valor, 0)) AS filed_total
    FROM ranked_filing_lines WHERE filing_no = filings GROUP BY ALL
), loaded AS (
    SELECT registro_ans, date_trunc('quarter', data_evento)::DATE AS quarter,
           sum(if(valor > 0, valor, 0)) AS stored_total
    FROM despesas_consolidadas GROUP BY ALL
)
SELECT registro_ans, quarter, source_file, stored_total, filed_total, filed_total - stored_total AS difference
FROM filed JOIN loaded USING (registro_ans, quarter)
WHERE filed_total <> stored_total
