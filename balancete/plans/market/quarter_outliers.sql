-- uses: quarter_totals
WITH centred AS (
    SELECT *, median(total::DECIMAL(30, 6)) OVER (PARTITION BY registro_ans) AS middle FROM quarter_totals
    QUALIFY count(*) OVER (PARTITION BY registro_ans) >= 6
), spread AS (
    SELECT *, median(abs(total - middle)) OVER (PARTITION BY registro_ans) AS deviation FROM centred
)
SELECT registro_ans, quarter, total, middle::DOUBLE AS median_total, deviation::DOUBLE AS mad,
       (total - middle)::DOUBLE / nullif(deviation, 0)::DOUBLE AS score
FROM spread
WHERE abs(total - middle) > 5 * deviation
