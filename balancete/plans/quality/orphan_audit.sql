SELECT id, registro_ans, data_evento, valor
FROM despesas_consolidadas ANTI JOIN operadoras USING (registro_ans)
WHERE registro_ans IS NOT NULL
