-- uses: edition_records
SELECT registro_ans, cnpj, razao_social, modalidade, uf,
       min(edition_date) OVER (PARTITION BY registro_ans) AS first_seen, edition_date AS last_seen
FROM edition_records
QUALIFY edition_date = max(edition_date) OVER (PARTITION BY registro_ans)
