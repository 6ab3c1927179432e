-- uses: delivery_fact
SELECT delivery_delay, count(*) AS review_count,
       count(*) FILTER (review_score = 1) AS stars_1, count(*) FILTER (review_score = 2) AS stars_2,
       count(*) FILTER (review_score = 3) AS stars_3, count(*) FILTER (review_score = 4) AS stars_4,
       count(*) FILTER (review_score = 5) AS stars_5, avg(review_score) AS avg_review_score,
       avg((review_score <= 2)::DOUBLE) * 100 AS bad_review_pct
FROM delivery_fact
WHERE delivery_delay IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1
