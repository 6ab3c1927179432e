-- uses: delivery_fact
SELECT floor(haversine_distance_km / 250)::BIGINT * 250 AS band_start_km,
       count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       late_orders / total_orders * 100 AS late_rate_pct, avg(delivery_delay) AS avg_delay,
       avg(estimated_delivery_days) AS avg_promised_days,
       quantile_cont(actual_delivery_days, 0.5) AS median_delivery_days,
       quantile_cont(actual_delivery_days, 0.9) AS p90_delivery_days
FROM delivery_fact
WHERE haversine_distance_km IS NOT NULL
GROUP BY 1
