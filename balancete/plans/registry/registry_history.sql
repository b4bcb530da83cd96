-- uses: edition_records
WITH runs AS (
    SELECT *, edition_no - row_number() OVER (
        PARTITION BY registro_ans, cnpj, razao_social, modalidade, uf ORDER BY edition_date
    ) AS run
    FROM edition_records
)
SELECT registro_ans, row_number() OVER (PARTITION BY registro_ans ORDER BY min(edition_date)) AS version_no,
       min(edition_date) AS valid_from, last(next_edition ORDER BY edition_date) AS valid_to,
       cnpj, razao_social, modalidade, uf
FROM runs
GROUP BY registro_ans, cnpj, razao_social, modalidade, uf, run
