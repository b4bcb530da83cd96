-- uses: expense_lines
SELECT razao_social, uf, sum(valor) AS total_despesas, avg(valor) AS media_trimestral,
       coalesce(stddev_samp(valor), 0) AS desvio_padrao,
       row_number() OVER (ORDER BY sum(valor) DESC, razao_social, uf) AS position
FROM expense_lines
WHERE razao_social IS NOT NULL AND uf IS NOT NULL
GROUP BY razao_social, uf
