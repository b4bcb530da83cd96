SELECT column_name, raw_value, count(*) AS occurrences, (SELECT count(*) FROM statement_lines) AS table_rows
FROM (
    UNPIVOT statement_lines ON reg_ans, cd_conta_contabil, descricao, vl_saldo_final
    INTO NAME column_name VALUE raw_value
)
GROUP BY column_name, raw_value
HAVING 100 * count(*) >= (SELECT count(*) FROM statement_lines)
