-- uses: published_facts
WITH totals AS (
    SELECT registro_ans, razao_social, data_evento, sum(valor) AS total
    FROM published_facts WHERE data_evento IS NOT NULL GROUP BY ALL
), growth AS (
    -- Dividing whole cents to three places and then rounding keeps the result exact.
    SELECT registro_ans, a.razao_social,
           round((((z.total - a.total) * 10000000)::HUGEINT // (a.total * 100)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS pct
    FROM totals a JOIN totals z USING (registro_ans)
    WHERE a.total > 0
      AND a.data_evento = (SELECT min(data_evento) FROM totals)
      AND z.data_evento = (SELECT max(data_evento) FROM totals)
), high AS (
    SELECT razao_social FROM totals
    QUALIFY total * count(*) OVER (PARTITION BY data_evento) > sum(total) OVER (PARTITION BY data_evento)
)
SELECT 'growth' AS report, row_number() OVER (ORDER BY pct DESC, registro_ans) AS position,
       razao_social AS label, pct AS figure
FROM growth
QUALIFY position <= 5
UNION ALL
SELECT 'states', row_number() OVER (ORDER BY sum(valor) DESC, uf NULLS LAST) AS position, uf, sum(valor)
FROM published_facts
GROUP BY uf
QUALIFY position <= 5
UNION ALL
SELECT 'above_average', row_number() OVER (ORDER BY count(*) DESC, razao_social NULLS LAST), razao_social, count(*)
FROM high
GROUP BY razao_social
HAVING count(*) >= 2
