-- uses: quarter_totals
WITH high AS (
    SELECT * FROM quarter_totals
    QUALIFY total * count(*) OVER (PARTITION BY quarter) > sum(total) OVER (PARTITION BY quarter)
), starts AS (
    SELECT *, lag(quarter) OVER (PARTITION BY registro_ans ORDER BY quarter)
                  IS DISTINCT FROM quarter - INTERVAL 3 MONTH AS is_start
    FROM high
), numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY registro_ans ORDER BY quarter) AS streak FROM starts
)
SELECT registro_ans, min(quarter) AS first_quarter, max(quarter) AS last_quarter,
       count(*) AS quarters, sum(total) AS total
FROM numbered
GROUP BY registro_ans, streak
HAVING count(*) > 1
