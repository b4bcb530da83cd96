-- uses: expense_lines
SELECT registro_ans, razao_social, count(*) AS quarters, avg(total) AS mean_total,
       median(total::DOUBLE) AS median_total, coalesce(stddev_samp(total), 0) AS stddev_total,
       first(quarter ORDER BY total DESC, quarter) AS peak_quarter
FROM (
    SELECT registro_ans, razao_social, quarter, sum(valor) AS total
    FROM expense_lines WHERE quarter IS NOT NULL GROUP BY ALL
)
GROUP BY registro_ans, razao_social
