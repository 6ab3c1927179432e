-- uses: delivery_fact
SELECT avg(bad) FILTER (NOT is_late) * 100 AS on_time_bad_pct,
       avg(bad) FILTER (is_late) * 100 AS late_bad_pct,
       late_bad_pct - on_time_bad_pct AS bad_lift_points,
       late_bad_pct / nullif(on_time_bad_pct, 0) AS bad_lift_ratio
FROM (SELECT is_late, coalesce(review_score <= 2, false)::DOUBLE AS bad FROM delivery_fact)
