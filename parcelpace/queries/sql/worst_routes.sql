-- uses: route_performance
SELECT * EXCLUDE (is_worst) FROM route_performance ORDER BY late_rank LIMIT 10
