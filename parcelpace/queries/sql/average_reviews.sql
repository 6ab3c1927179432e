SELECT order_id, count(*) AS review_count, count(review_score) AS scored_count,
       avg(review_score) AS avg_review_score, min(review_score) AS min_score,
       max(review_score) AS max_score
FROM (SELECT DISTINCT * FROM order_reviews)
GROUP BY 1
