-- uses: quarter_totals
WITH known AS (
    SELECT registro_ans, quarter, total FROM quarter_totals SEMI JOIN operadoras USING (registro_ans)
), shifted AS (
    SELECT registro_ans, (quarter + INTERVAL 3 MONTH)::DATE AS quarter, total AS earlier FROM known
), paired AS (
    SELECT * FROM known FULL JOIN shifted USING (registro_ans, quarter)
)
SELECT uf, quarter, coalesce(sum(earlier), 0) AS previous_total,
       coalesce(sum(total) FILTER (earlier IS NULL), 0) AS entering,
       coalesce(sum(earlier) FILTER (total IS NULL), 0) AS leaving,
       coalesce(sum(total - earlier), 0) AS continuing, coalesce(sum(total), 0) AS total
FROM paired JOIN operadoras USING (registro_ans)
WHERE quarter > (SELECT min(quarter) FROM known) AND quarter <= (SELECT max(quarter) FROM known)
GROUP BY uf, quarter
