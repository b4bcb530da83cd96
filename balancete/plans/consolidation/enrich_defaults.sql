-- uses: typed_lines, flagged_insurers
SELECT source_file, line_no, l.registro_ans, coalesce(valor, 0) AS valor,
       i.registro_ans IS NOT NULL AS "matched",
       if("matched", cnpj, '00000000000000') AS cnpj,
       if("matched", razao_social, 'DESCONHECIDO') AS razao_social,
       if("matched", uf, 'ND') AS uf,
       if("matched", modalidade, 'ND') AS modalidade,
       coalesce(cnpj_valido, false) AS cnpj_valido
FROM typed_lines l LEFT JOIN flagged_insurers i ON l.registro_ans = i.registro_ans
