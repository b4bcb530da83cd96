-- uses: ranked_filing_lines
WITH prefixed AS (
    SELECT *, left(conta, unnest(range(1, length(conta) + 1))) AS prefix
    FROM ranked_filing_lines WHERE filing_no = filings
)
SELECT quarter, prefix, count(*) AS lines, count(DISTINCT registro_ans) AS insurers,
       sum(valor) AS total, sum(if(prefix = conta, valor, 0)) AS own_total
FROM prefixed
GROUP BY ALL
