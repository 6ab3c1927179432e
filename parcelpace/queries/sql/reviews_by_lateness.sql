-- uses: delivery_fact
WITH fenced AS (
    SELECT is_late, review_score, quantile_cont(review_score, 0.25) OVER cohort AS low,
           quantile_cont(review_score, 0.75) OVER cohort AS high,
           review_score BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS is_inside
    FROM delivery_fact
    WINDOW cohort AS (PARTITION BY is_late)
)
SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS delivery_status,
       count(review_score) AS review_count, avg(review_score) AS avg_review_score,
       any_value(low) AS q1, quantile_cont(review_score, 0.5) AS median_review_score,
       any_value(high) AS q3, min(review_score) FILTER (is_inside) AS whisker_low,
       max(review_score) FILTER (is_inside) AS whisker_high,
       count(*) FILTER (NOT is_inside) AS outlier_count
FROM fenced
GROUP BY 1
