-- uses: keyed_registry
SELECT registro_ans, cnpj, razao_social, modalidade, uf, count(*) OVER same_key AS source_rows
FROM keyed_registry
WHERE registro_ans <> ''
WINDOW same_key AS (PARTITION BY registro_ans)
QUALIFY row_no = max(row_no) OVER same_key
