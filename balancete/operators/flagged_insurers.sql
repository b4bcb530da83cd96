-- uses: keyed_registry, cnpj_audit
-- The last registry row of each key, with the verdict on its tax id.
SELECT registro_ans, cnpj, razao_social, modalidade, uf, cnpj_valido
FROM keyed_registry JOIN cnpj_audit USING (row_no)
WHERE registro_ans <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY registro_ans)
