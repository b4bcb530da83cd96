-- uses: expense_summary
WITH running AS (
    SELECT *, sum(total_despesas) OVER (ORDER BY position) AS running_total, sum(total_despesas) OVER () AS grand
    FROM expense_summary
)
SELECT position, razao_social, uf, total_despesas, running_total,
       running_total::DOUBLE / grand::DOUBLE AS running_share,
       CASE WHEN running_total - total_despesas < 0.80 * grand THEN 'A'
            WHEN running_total - total_despesas < 0.95 * grand THEN 'B' ELSE 'C' END AS band
FROM running
