-- uses: state_performance
SELECT * EXCLUDE (is_worst) FROM state_performance ORDER BY delay_rank LIMIT 5
