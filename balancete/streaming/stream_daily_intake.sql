-- uses: typed_lines
SELECT published_at::DATE AS published_day, count(DISTINCT source_file) AS files, count(*) AS lines,
       count(*) - count(valor) AS bad_amounts, sum(if(valor > 0, valor, 0)) AS positive_total
FROM (SELECT DISTINCT * FROM typed_lines)
GROUP BY published_day
