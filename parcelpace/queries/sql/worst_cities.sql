-- uses: city_performance
SELECT * EXCLUDE (is_worst) FROM city_performance ORDER BY delay_rank LIMIT 10
