-- uses: expense_lines
WITH dated AS (
    SELECT date_trunc('month', published_at)::DATE AS batch_month, razao_social, uf, valor FROM expense_lines
)
SELECT b.batch_month, b.razao_social, b.uf, min(l.batch_month) = b.batch_month AS inserted, count(*) AS lines,
       sum(valor) AS total_despesas, avg(valor) AS media_trimestral, coalesce(stddev_samp(valor), 0) AS desvio_padrao
FROM (SELECT DISTINCT batch_month, razao_social, uf FROM dated) b
JOIN dated l ON l.razao_social = b.razao_social AND l.uf = b.uf AND l.batch_month <= b.batch_month
GROUP BY b.batch_month, b.razao_social, b.uf
