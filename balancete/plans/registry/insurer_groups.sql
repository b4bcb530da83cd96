-- uses: expense_lines
WITH RECURSIVE described AS (
    SELECT registro_ans, if(cnpj_valido, left(regexp_replace(cnpj, '[^0-9]', '', 'g'), 8), NULL) AS root,
           nullif(nullif(razao_social, ''), 'DESCONHECIDO') AS name
    FROM flagged_insurers
), tied AS (
    SELECT a.registro_ans AS one, b.registro_ans AS other FROM described a JOIN described b USING (root)
    UNION
    SELECT a.registro_ans, b.registro_ans FROM described a JOIN described b USING (name)
), reached AS (
    SELECT registro_ans, registro_ans AS member FROM described
    UNION
    SELECT registro_ans, other FROM reached JOIN tied ON member = one
), spent AS (
    SELECT registro_ans AS member, sum(valor) AS total FROM expense_lines GROUP BY ALL
)
SELECT registro_ans, min(member) AS group_key, count(*) AS group_size, coalesce(sum(total), 0) AS group_total
FROM reached LEFT JOIN spent USING (member)
GROUP BY registro_ans
