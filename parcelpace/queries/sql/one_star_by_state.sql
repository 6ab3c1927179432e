-- uses: delivery_fact
SELECT seller_state, count(*) FILTER (review_score = 1) AS one_star_reviews,
       count(*) AS total_orders,
       round_even(one_star_reviews / total_orders * 100 * 100, 0) / 100 AS one_star_rate_pct,
       row_number() OVER (ORDER BY one_star_reviews DESC, seller_state) AS one_star_rank,
       one_star_rank <= 10 AS is_top_ten
FROM delivery_fact
WHERE seller_state IS NOT NULL
GROUP BY 1
HAVING one_star_reviews > 0
