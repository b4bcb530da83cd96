-- uses: typed_lines, flagged_insurers
-- The positive lines of known insurers, with all their columns.
SELECT *
FROM typed_lines JOIN flagged_insurers USING (registro_ans)
WHERE valor > 0 AND razao_social IS DISTINCT FROM 'DESCONHECIDO'
