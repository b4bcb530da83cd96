WITH filed AS (
    SELECT DISTINCT registro_ans, date_trunc('quarter', data_evento)::DATE AS quarter FROM despesas_consolidadas
), due AS (
    SELECT registro_ans, first_due, last_due,
           unnest(generate_series(first_due, last_due, INTERVAL 3 MONTH))::DATE AS quarter
    FROM (
        SELECT registro_ans, (SELECT min(quarter) FROM filed) AS first_due, (SELECT max(quarter) FROM filed) AS last_due
        FROM operadoras
    )
), unfiled AS (
    SELECT *, date_diff('month', first_due, quarter) // 3
                  - row_number() OVER (PARTITION BY registro_ans ORDER BY quarter) AS run
    FROM due ANTI JOIN filed USING (registro_ans, quarter)
)
SELECT registro_ans, min(quarter) AS gap_start, max(quarter) AS gap_end, count(*) AS quarters,
       CASE WHEN gap_start = first_due AND gap_end = last_due THEN 'never'
            WHEN gap_start = first_due THEN 'before_first'
            WHEN gap_end = last_due THEN 'after_last' ELSE 'between' END AS gap_kind
FROM unfiled
GROUP BY registro_ans, run, first_due, last_due
