-- uses: typed_lines
SELECT source_file, line_no, coalesce(l.valor, 0) AS valor,
       CASE WHEN l.valor IS NOT NULL THEN 'ok' WHEN vl_saldo_final IS NULL THEN 'missing' ELSE 'junk' END AS outcome
FROM typed_lines l
