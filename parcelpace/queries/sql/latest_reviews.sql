-- uses: time_texts
SELECT order_id, review_id, review_score, created.moment AS review_creation_date,
       answered.moment AS review_answer_timestamp
FROM order_reviews r
LEFT JOIN time_texts created ON created.text = r.review_creation_date
LEFT JOIN time_texts answered ON answered.text = r.review_answer_timestamp
WHERE (created.is_malformed OR answered.is_malformed) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY created.moment DESC NULLS FIRST, review_id DESC) = 1
