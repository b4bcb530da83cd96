-- uses: expense_lines, edition_records
SELECT c.edition_date, r.registro_ans IS NOT NULL AS listed, r.uf AS uf_then, l.uf AS uf_now,
       count(*) AS lines, count(DISTINCT l.registro_ans) AS insurers, sum(valor) AS total
FROM expense_lines l
ASOF LEFT JOIN edition_calendar c ON l.published_at::DATE >= c.edition_date
LEFT JOIN edition_records r ON r.edition_date = c.edition_date AND r.registro_ans = l.registro_ans
GROUP BY ALL
