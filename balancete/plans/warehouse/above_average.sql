-- uses: period_benchmarks
SELECT razao_social, sum(acima_da_media)::BIGINT AS trimestres_acima_media,
       row_number() OVER (ORDER BY trimestres_acima_media DESC, razao_social NULLS LAST) AS position
FROM period_benchmarks JOIN operadoras USING (registro_ans)
GROUP BY razao_social
HAVING trimestres_acima_media >= 2
