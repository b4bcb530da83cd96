-- uses: ranked_filing_lines
SELECT registro_ans, quarter,
       sum(if(conta LIKE '3%', valor, 0)) AS revenue,
       sum(if(conta LIKE '41%', valor, 0)) AS care_costs,
       sum(if(conta LIKE '4%' AND conta NOT LIKE '41%', valor, 0)) AS other_expenses,
       if(revenue > 0, care_costs::DOUBLE / revenue::DOUBLE, NULL) AS care_ratio,
       if(revenue > 0, (care_costs + other_expenses)::DOUBLE / revenue::DOUBLE, NULL) AS expense_ratio
FROM ranked_filing_lines
WHERE filing_no = filings
GROUP BY registro_ans, quarter
