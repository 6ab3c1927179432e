-- uses: delivery_fact
SELECT year(order_purchase_timestamp)::INTEGER AS order_year, count(review_score) AS total_reviews,
       count(*) FILTER (review_score <= 2) AS bad_reviews,
       round_even(bad_reviews / nullif(total_reviews, 0) * 100 * 100, 0) / 100
           AS bad_review_rate_pct
FROM delivery_fact
GROUP BY 1
