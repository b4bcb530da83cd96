-- uses: quarter_totals
WITH markets AS (
    SELECT uf, quarter, count(*) AS insurers, sum(total) AS total, list(total::DOUBLE ORDER BY total DESC) AS totals
    FROM quarter_totals JOIN operadoras USING (registro_ans) WHERE total > 0 GROUP BY uf, quarter
)
SELECT uf, quarter, insurers, total,
       list_sum(list_transform(totals, lambda t: (100 * t / total) ** 2)) AS hhi,
       list_sum(totals[1:4]) / total AS top4_share,
       list_sum(list_transform(totals, lambda a: list_sum(list_transform(totals, lambda b: abs(a - b)))))
           / (2 * insurers * total) AS gini
FROM markets
