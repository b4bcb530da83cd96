-- uses: quarter_totals
WITH ranked AS (
    SELECT uf, quarter, row_number() OVER (PARTITION BY uf, quarter ORDER BY total DESC, registro_ans) AS position,
           registro_ans, razao_social, total
    FROM quarter_totals JOIN operadoras USING (registro_ans)
)
SELECT r.*, p.position AS previous_position
FROM ranked r LEFT JOIN ranked p ON p.registro_ans = r.registro_ans AND p.quarter + INTERVAL 3 MONTH = r.quarter
WHERE r.position <= 3
