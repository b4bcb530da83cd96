WITH population AS (
    SELECT id, date_trunc('quarter', data_evento)::DATE AS quarter, registro_ans, valor
    FROM despesas_consolidadas WHERE data_evento IS NOT NULL AND valor > 0
), laid_out AS (
    SELECT *, sum(valor) OVER (PARTITION BY quarter ORDER BY id) AS running,
           sum(valor) OVER (PARTITION BY quarter) AS total
    FROM population
)
SELECT id, quarter, registro_ans, valor,
       len(list_filter(
           range(1, 400, 2), lambda odd: odd * total > 400 * (running - valor) AND odd * total <= 400 * running
       )) AS hits
FROM laid_out
WHERE hits > 0
