-- uses: expense_lines
SELECT source_file, line_no, registro_ans, cnpj, razao_social, modalidade, uf, valor, cnpj_valido FROM expense_lines
