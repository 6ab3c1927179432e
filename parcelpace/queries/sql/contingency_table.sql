-- uses: delivery_fact
WITH flags AS (
    SELECT coalesce(review_score = 1, false) AS is_bad_review, is_late FROM delivery_fact
), cells AS (
    SELECT is_bad_review, unnest((SELECT list(DISTINCT is_late) FROM flags)) AS is_late
    FROM (SELECT DISTINCT is_bad_review FROM flags)
), counted AS (
    SELECT c.is_bad_review, c.is_late, count(f.is_late) AS observed
    FROM cells c LEFT JOIN flags f ON f.is_bad_review = c.is_bad_review AND f.is_late = c.is_late
    GROUP BY 1, 2
)
SELECT *, sum(observed) OVER (PARTITION BY is_bad_review)
          * sum(observed) OVER (PARTITION BY is_late) / sum(observed) OVER () AS expected
FROM counted
