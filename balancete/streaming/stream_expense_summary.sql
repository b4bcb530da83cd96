-- uses: expense_lines
SELECT razao_social, uf, count(*) AS lines, sum(valor) AS total_despesas, avg(valor) AS media_trimestral,
       coalesce(stddev_samp(valor), 0) AS desvio_padrao
FROM expense_lines
WHERE razao_social IS NOT NULL AND uf IS NOT NULL
GROUP BY ALL
