-- uses: typed_lines
WITH cells AS (
    SELECT quarter,
           unnest(['data_txt', 'reg_ans', 'cd_conta_contabil', 'vl_saldo_inicial', 'vl_saldo_final']) AS column_name,
           unnest([data_txt, reg_ans, cd_conta_contabil, vl_saldo_inicial, vl_saldo_final]) AS value
    FROM statement_lines JOIN (SELECT DISTINCT source_file, quarter FROM typed_lines) USING (source_file)
), shapes AS (
    SELECT column_name, quarter,
           regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape,
           count(*) AS lines, count(*) / sum(count(*)) OVER (PARTITION BY column_name, quarter) AS share,
           min(value) AS example
    FROM cells
    GROUP BY column_name, quarter, shape
)
SELECT now.* EXCLUDE (example),
       CASE WHEN now.quarter - INTERVAL 3 MONTH IN (SELECT quarter FROM shapes) THEN coalesce(before.share, 0) END
           AS previous_share,
       now.example
FROM shapes AS now LEFT JOIN shapes AS before
    ON before.column_name = now.column_name AND before.shape IS NOT DISTINCT FROM now.shape
    AND before.quarter = now.quarter - INTERVAL 3 MONTH
