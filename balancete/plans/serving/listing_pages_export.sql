-- uses: expense_summary
SELECT (position + 9) // 10 AS page,
       list({'razao_social': razao_social, 'uf': uf, 'total_despesas': total_despesas} ORDER BY position) AS data,
       {'total': (sum(count(*)) OVER ())::BIGINT, 'limit': 10, 'pages_total': count(*) OVER ()} AS meta
FROM expense_summary
GROUP BY page
