-- uses: timed_rows
SELECT t.* EXCLUDE (is_malformed)
           REPLACE (created.moment AS review_creation_date,
                    answered.moment AS review_answer_timestamp)
FROM timed_rows t
LEFT JOIN time_texts created ON created.text = t.review_creation_date
LEFT JOIN time_texts answered ON answered.text = t.review_answer_timestamp
WHERE (t.is_malformed OR created.is_malformed OR answered.is_malformed) IS NOT TRUE
