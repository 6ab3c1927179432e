-- uses: delivery_fact
SELECT count(review_score) FILTER (NOT is_late) AS on_time_scored,
       count(review_score) FILTER (is_late) AS late_scored,
       avg(review_score) FILTER (NOT is_late) AS on_time_avg_score,
       avg(review_score) FILTER (is_late) AS late_avg_score,
       on_time_avg_score - late_avg_score AS satisfaction_gap,
       (on_time_avg_score - late_avg_score) / nullif(on_time_avg_score, 0) * 100 AS gap_pct
FROM delivery_fact
