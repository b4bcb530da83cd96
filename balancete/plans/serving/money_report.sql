-- uses: expense_summary
SELECT position, razao_social, uf,
       'R$ ' || replace(format('{:,}', floor(total_despesas)::BIGINT), ',', '.')
             || ',' || right(total_despesas::VARCHAR, 2) AS total_text
FROM expense_summary
