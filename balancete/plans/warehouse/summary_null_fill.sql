SELECT coalesce(nullif(o.razao_social, ''), '0') AS razao_social, coalesce(nullif(o.uf, ''), '0') AS uf,
       coalesce(sum(valor), 0) AS total_despesas, coalesce(avg(valor), 0) AS media_trimestral,
       coalesce(stddev_samp(valor), 0) AS desvio_padrao
FROM despesas_consolidadas JOIN operadoras o USING (registro_ans)
GROUP BY o.razao_social, o.uf
