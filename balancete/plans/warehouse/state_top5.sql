-- uses: state_type_cube
SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, uf NULLS LAST) AS position, uf,
       total AS total_despesas_estado, insurers AS qtd_operadoras, mean_per_insurer AS media_por_operadora
FROM state_type_cube
WHERE rolled = 3
QUALIFY position <= 5
