-- uses: keyed_registry, typed_lines
WITH registry_counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (coalesce(registro_ans, '') = '') AS key_missing,
           count(nullif(registro_ans, '')) - count(DISTINCT nullif(registro_ans, '')) AS key_repeated,
           count(*) FILTER (length(registro_ans) > 20) AS key_width,
           count(*) FILTER (length(cnpj) > 20) AS cnpj_width,
           count(*) FILTER (length(razao_social) > 255) AS razao_social_width,
           count(*) FILTER (length(modalidade) > 100) AS modalidade_width,
           count(*) FILTER (length(uf) > 2) AS uf_width
    FROM keyed_registry
), line_counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (length(l.registro_ans) > 20) AS line_key_width,
           count(*) FILTER (l.registro_ans <> '' AND r.registro_ans IS NULL) AS line_key_unknown,
           count(*) FILTER (length(descricao) > 255) AS descricao_width,
           count(*) FILTER (vl_saldo_final IS NOT NULL AND valor IS NULL) AS amount_type
    FROM typed_lines l
    LEFT JOIN (SELECT DISTINCT registro_ans FROM keyed_registry) r ON l.registro_ans = r.registro_ans
)
SELECT rule, violations, checked
FROM (UNPIVOT registry_counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations)
UNION ALL
SELECT rule, violations, checked
FROM (UNPIVOT line_counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations)
