-- uses: quarter_totals
WITH compared AS (
    SELECT t.registro_ans, t.quarter, t.total,
           max(e.total) FILTER (date_diff('month', e.quarter, t.quarter) = 3 AND e.total > 0) AS q,
           max(e.total) FILTER (date_diff('month', e.quarter, t.quarter) = 12 AND e.total > 0) AS y,
           sum(e.total) FILTER (date_diff('month', e.quarter, t.quarter) < 12) AS trailing_total,
           count(*) FILTER (date_diff('month', e.quarter, t.quarter) < 12) AS trailing_quarters
    FROM quarter_totals t JOIN quarter_totals e ON e.registro_ans = t.registro_ans AND e.quarter <= t.quarter
    GROUP BY ALL
)
-- Dividing whole cents to three places and then rounding keeps the result exact.
SELECT registro_ans, quarter, total,
       round((((total - q) * 10000000)::HUGEINT // (q * 100)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS qoq_pct,
       round((((total - y) * 10000000)::HUGEINT // (y * 100)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS yoy_pct,
       trailing_total, trailing_quarters
FROM compared
