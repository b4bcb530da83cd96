-- uses: quarter_totals
SELECT registro_ans, cnpj, razao_social, uf, coalesce(sum(total), 0) AS total_despesas,
       coalesce(
           list({'quarter': quarter, 'total': total, 'lines': lines} ORDER BY quarter) FILTER (quarter IS NOT NULL), []
       ) AS history
FROM operadoras LEFT JOIN quarter_totals USING (registro_ans)
GROUP BY registro_ans, cnpj, razao_social, uf
