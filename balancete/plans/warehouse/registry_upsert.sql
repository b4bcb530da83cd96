-- uses: registry_dedup
WITH accepted AS (
    SELECT * EXCLUDE (source_rows) FROM registry_dedup
    WHERE (length(registro_ans) > 20 OR length(cnpj) > 20 OR length(razao_social) > 255
           OR length(modalidade) > 100 OR length(uf) > 2) IS NOT TRUE
)
SELECT *, 'inserted' AS change_kind FROM accepted ANTI JOIN operadoras USING (registro_ans)
UNION ALL
SELECT *, 'retained' FROM operadoras ANTI JOIN accepted USING (registro_ans)
UNION ALL
SELECT *, 'unchanged' FROM (FROM accepted INTERSECT FROM operadoras)
UNION ALL
SELECT *, 'updated' FROM (FROM accepted EXCEPT FROM operadoras) SEMI JOIN operadoras USING (registro_ans)
