-- uses: period_benchmarks
SELECT registro_ans, razao_social, count(*) AS periods_above, max(data_evento) AS last_period
FROM period_benchmarks JOIN operadoras USING (registro_ans)
WHERE acima_da_media = 1
GROUP BY registro_ans, razao_social
HAVING periods_above >= 2
