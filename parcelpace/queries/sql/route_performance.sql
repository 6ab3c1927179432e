-- uses: delivery_fact
SELECT shipping_route, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       avg(delivery_delay) AS avg_delay, avg(haversine_distance_km) AS avg_distance_km,
       round_even(late_orders / total_orders * 100 * 100, 0) / 100 AS late_rate_pct,
       row_number() OVER (ORDER BY late_orders DESC, shipping_route) AS late_rank,
       late_rank <= 10 AS is_worst
FROM delivery_fact
WHERE shipping_route IS NOT NULL
GROUP BY 1
