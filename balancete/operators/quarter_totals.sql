SELECT registro_ans, date_trunc('quarter', data_evento)::DATE AS quarter, sum(valor) AS total, count(*) AS lines
FROM despesas_consolidadas
WHERE registro_ans IS NOT NULL AND data_evento IS NOT NULL AND valor IS NOT NULL
GROUP BY ALL
