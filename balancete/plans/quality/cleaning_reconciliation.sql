-- uses: typed_lines, flagged_insurers
SELECT source_file, CASE
    WHEN i.registro_ans IS NULL THEN 'unknown_insurer'
    WHEN razao_social = 'DESCONHECIDO' THEN 'placeholder_name'
    WHEN valor IS NULL THEN 'bad_amount'
    WHEN valor <= 0 THEN 'not_positive'
    WHEN razao_social IS NULL OR uf IS NULL THEN 'no_name_or_state'
    ELSE 'summarised'
END AS fate, count(*) AS lines, sum(coalesce(valor, 0)) AS amount
FROM typed_lines l LEFT JOIN flagged_insurers i ON l.registro_ans = i.registro_ans
GROUP BY ALL
