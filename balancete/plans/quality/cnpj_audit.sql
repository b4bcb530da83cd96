WITH cleaned AS (
    SELECT row_no, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits,
           list_transform(regexp_extract_all(cnpj, '[0-9]'), lambda c: c::INTEGER) AS d
    FROM registry_rows
), remainders AS (
    SELECT *,
           list_sum(list_transform([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], lambda w, i: w * d[i])) % 11 AS r1,
           list_sum(list_transform([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], lambda w, i: w * d[i])) % 11 AS r2
    FROM cleaned
), checked AS (
    SELECT row_no, digits, CASE
        WHEN digits IS NULL THEN 'missing'
        WHEN length(digits) <> 14 THEN 'length'
        WHEN list_min(d) = list_max(d) THEN 'all_equal'
        WHEN d[13] <> if(r1 < 2, 0, 11 - r1) THEN 'first_check'
        WHEN d[14] <> if(r2 < 2, 0, 11 - r2) THEN 'second_check'
        ELSE 'ok'
    END AS reason
    FROM remainders
)
SELECT row_no, digits, reason = 'ok' AS cnpj_valido, reason FROM checked
