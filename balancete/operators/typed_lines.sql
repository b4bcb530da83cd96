-- Every statement line with its stripped key, its file's quarter, its account digits and both
-- balances, which are null if missing or junk.
WITH rewritten AS (
    SELECT *,
           list_transform(
               [vl_saldo_inicial, vl_saldo_final],
               lambda t: regexp_replace(replace(replace(t, '.', ''), ',', '.'), '^[\s\v]+|[\s\v]+$', '', 'g')
           ) AS numbers
    FROM statement_lines
), parsed AS (
    SELECT * EXCLUDE (numbers),
           list_transform(numbers, lambda n: CASE
               WHEN regexp_full_match(n, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(round(TRY_CAST(n AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2))
           END) AS amounts
    FROM rewritten
)
SELECT * EXCLUDE (amounts),
       regexp_replace(reg_ans, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS registro_ans,
       make_date(
           TRY_CAST(regexp_extract(source_file, '([1-4])[Tt](20[0-9][0-9])', 2) AS INTEGER),
           TRY_CAST(regexp_extract(source_file, '([1-4])[Tt](20[0-9][0-9])', 1) AS INTEGER) * 3 - 2,
           1
       ) AS quarter,
       regexp_replace(cd_conta_contabil, '[^0-9]', '', 'g') AS conta,
       amounts[1] AS opening,
       amounts[2] AS valor
FROM parsed
