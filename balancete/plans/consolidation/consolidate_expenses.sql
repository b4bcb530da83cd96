-- uses: expense_lines
SELECT cnpj, razao_social, registro_ans, modalidade, uf, valor FROM expense_lines
