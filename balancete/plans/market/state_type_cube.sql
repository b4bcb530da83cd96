WITH located AS (
    SELECT *, date_trunc('quarter', data_evento)::DATE AS quarter
    FROM despesas_consolidadas JOIN operadoras USING (registro_ans)
)
SELECT grouping(uf, modalidade, quarter) AS rolled, uf, modalidade, quarter,
       sum(valor) AS total, count(DISTINCT registro_ans) AS insurers,
       -- Dividing whole numbers to three places and then rounding keeps the result exact.
       round(((total * 1000)::HUGEINT // insurers)::DECIMAL(30) * 0.001, 2) AS mean_per_insurer
FROM located
GROUP BY CUBE (uf, modalidade, quarter)
HAVING count(*) > 0
