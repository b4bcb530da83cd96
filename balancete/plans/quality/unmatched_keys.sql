-- uses: typed_lines, registry_dedup, edition_records
SELECT u.*,
       (SELECT max(edition_date) FROM edition_records e WHERE e.registro_ans = u.registro_ans) AS last_listed,
       (SELECT min(r.registro_ans) FROM registry_dedup r WHERE ltrim(r.registro_ans, '0') = ltrim(u.registro_ans, '0'))
           AS similar_key
FROM (
    SELECT registro_ans, count(*) AS lines, sum(if(valor > 0, valor, 0)) AS positive_total
    FROM typed_lines ANTI JOIN registry_dedup USING (registro_ans) WHERE registro_ans <> '' GROUP BY ALL
) u
