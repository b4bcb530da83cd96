WITH forms AS (
    SELECT DISTINCT trim(regexp_replace(upper(strip_accents(razao_social)), '[^A-Z0-9]+', ' ', 'g')) AS form
    FROM registry_rows
), pieces AS (
    SELECT form, piece, count(*) OVER (PARTITION BY form) AS size
    FROM (SELECT DISTINCT form, substr(form, unnest(range(1, length(form) - 1)), 3) AS piece FROM forms)
)
SELECT a.form AS name_a, b.form AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.form < b.form
GROUP BY a.form, b.form, a.size, b.size
HAVING similarity >= 0.8
