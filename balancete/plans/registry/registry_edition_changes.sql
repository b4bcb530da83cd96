-- uses: edition_records
WITH altered AS (
    SELECT b.edition_date, b.registro_ans, unnest(['cnpj', 'razao_social', 'modalidade', 'uf']) AS change_kind,
           unnest([a.cnpj, a.razao_social, a.modalidade, a.uf]) AS old_value,
           unnest([b.cnpj, b.razao_social, b.modalidade, b.uf]) AS new_value
    FROM edition_records a JOIN edition_records b ON a.registro_ans = b.registro_ans AND a.next_edition = b.edition_date
)
SELECT * FROM altered WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT b.edition_date, b.registro_ans, 'entered', NULL, NULL
FROM edition_records b
ANTI JOIN edition_records a ON a.registro_ans = b.registro_ans AND a.next_edition = b.edition_date
WHERE b.previous_edition IS NOT NULL
UNION ALL
SELECT a.next_edition, a.registro_ans, 'left', NULL, NULL
FROM edition_records a
ANTI JOIN edition_records b ON a.registro_ans = b.registro_ans AND a.next_edition = b.edition_date
WHERE a.next_edition IS NOT NULL
