SELECT coalesce(quarter(data_evento) || 'T' || year(data_evento), 'sem_data') AS folder,
       count(*) AS lines, count(DISTINCT registro_ans) AS insurers, sum(valor) AS total,
       sum(length(concat(razao_social, descricao_conta)))::BIGINT AS text_chars
FROM despesas_consolidadas LEFT JOIN operadoras USING (registro_ans)
GROUP BY ALL
