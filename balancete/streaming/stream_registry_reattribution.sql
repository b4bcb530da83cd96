-- uses: typed_lines, stream_registry_current
WITH attributed AS (
    SELECT registro_ans, valor, razao_social, uf,
           CASE WHEN last_seen IS NULL THEN 'waiting'
                WHEN razao_social != 'DESCONHECIDO' AND uf IS NOT NULL THEN 'summarised'
                ELSE 'excluded' END AS status
    FROM typed_lines LEFT JOIN stream_registry_current USING (registro_ans)
    WHERE registro_ans != '' AND valor > 0
)
SELECT status, if(status = 'summarised', razao_social, NULL) AS razao_social, if(status = 'summarised', uf, NULL) AS uf,
       count(DISTINCT registro_ans) AS insurers, count(*) AS lines, sum(valor)::DECIMAL(20, 2) AS total
FROM attributed
GROUP BY 1, 2, 3
