-- uses: one_star_by_state
SELECT * EXCLUDE (is_top_ten) FROM one_star_by_state ORDER BY one_star_rank LIMIT 10
