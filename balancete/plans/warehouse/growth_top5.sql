WITH opening AS (
    SELECT registro_ans, sum(valor) AS total_ini FROM despesas_consolidadas
    WHERE data_evento = (SELECT min(data_evento) FROM despesas_consolidadas) GROUP BY ALL HAVING sum(valor) > 0
), closing AS (
    SELECT registro_ans, sum(valor) AS total_fim FROM despesas_consolidadas
    WHERE data_evento = (SELECT max(data_evento) FROM despesas_consolidadas) GROUP BY ALL
), growth AS (
    -- Dividing whole cents to three places and then rounding keeps the result exact.
    SELECT registro_ans, razao_social, total_ini, total_fim,
           round((((total_fim - total_ini) * 10000000)::HUGEINT // (total_ini * 100)::HUGEINT)::DECIMAL(30) * 0.001, 2)
               AS crescimento_pct
    FROM operadoras JOIN opening USING (registro_ans) JOIN closing USING (registro_ans)
)
SELECT row_number() OVER (ORDER BY crescimento_pct DESC NULLS LAST, registro_ans) AS position, *
FROM growth
QUALIFY position <= 5
