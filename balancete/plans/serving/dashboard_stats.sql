-- uses: expense_summary
SELECT row_number() OVER (ORDER BY sum(total_despesas) DESC, uf) AS position, uf,
       sum(total_despesas) AS total_uf, sum(sum(total_despesas)) OVER () AS total_geral
FROM expense_summary
GROUP BY uf
UNION ALL
SELECT 0, NULL, NULL, 0 WHERE NOT EXISTS (FROM expense_summary)
