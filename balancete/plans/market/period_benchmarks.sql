SELECT *, avg(total) OVER same_date AS period_mean,
       if(total * count(total) OVER same_date > sum(total) OVER same_date, 1, 0) AS acima_da_media
FROM (
    SELECT data_evento, registro_ans, sum(valor) AS total
    FROM despesas_consolidadas WHERE data_evento IS NOT NULL GROUP BY ALL
)
WINDOW same_date AS (PARTITION BY data_evento)
