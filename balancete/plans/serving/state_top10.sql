-- uses: dashboard_stats
SELECT position, uf, total_uf FROM dashboard_stats WHERE position BETWEEN 1 AND 10
