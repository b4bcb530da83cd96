-- uses: expense_lines
SELECT uf, count(DISTINCT registro_ans) AS insurers,
       count(DISTINCT registro_ans) FILTER (NOT cnpj_valido) AS invalid_insurers,
       sum(valor) AS total, sum(if(cnpj_valido, 0, valor)) AS invalid_total,
       invalid_total::DOUBLE / total::DOUBLE AS invalid_share
FROM expense_lines
GROUP BY uf
