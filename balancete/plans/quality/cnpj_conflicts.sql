-- uses: keyed_registry, cnpj_audit
SELECT digits,
       count(DISTINCT nullif(registro_ans, '')) AS key_count,
       count(DISTINCT nullif(regexp_replace(razao_social, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), ''))
           AS name_count,
       first(razao_social ORDER BY row_no DESC) AS current_name
FROM keyed_registry JOIN cnpj_audit USING (row_no)
WHERE cnpj_valido
GROUP BY digits
HAVING key_count > 1 OR name_count > 1
