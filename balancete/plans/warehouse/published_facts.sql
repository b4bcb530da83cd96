-- uses: expense_lines
-- The published fact without its ids, whose values are open.
SELECT registro_ans, quarter AS data_evento, valor, descricao AS descricao_conta, razao_social, uf FROM expense_lines
