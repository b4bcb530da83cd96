-- uses: typed_lines
-- The true numbers that the sketches estimate.
SELECT conta, period, count(*) AS lines, count(DISTINCT registro_ans) AS insurers
FROM (
    SELECT *, unnest([quarter(quarter) || 'T' || year(quarter), year(quarter)::VARCHAR, 'all']) AS period
    FROM typed_lines WHERE registro_ans <> '' AND conta <> '' AND quarter IS NOT NULL
)
GROUP BY ALL
