-- uses: ranked_filing_lines
WITH incoming AS (
    SELECT registro_ans, quarter, valor
    FROM ranked_filing_lines SEMI JOIN operadoras USING (registro_ans) WHERE filing_no = filings
), existing AS (
    SELECT registro_ans, date_trunc('quarter', data_evento)::DATE AS quarter, valor FROM despesas_consolidadas
), merged AS (
    SELECT *, 'kept' AS origin FROM existing ANTI JOIN incoming USING (registro_ans, quarter)
    UNION ALL
    SELECT *, 'replaced' FROM incoming SEMI JOIN existing USING (registro_ans, quarter) WHERE valor > 0
    UNION ALL
    SELECT *, 'added' FROM incoming ANTI JOIN existing USING (registro_ans, quarter) WHERE valor > 0
)
SELECT registro_ans, quarter, origin, count(*) AS lines, sum(valor) AS total FROM merged GROUP BY ALL
