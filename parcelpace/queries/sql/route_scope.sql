-- uses: delivery_fact
SELECT CASE WHEN seller_state = customer_state THEN 'intra_state' ELSE 'inter_state' END
           AS route_scope,
       count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       late_orders / total_orders * 100 AS late_rate_pct, avg(delivery_delay) AS avg_delay,
       avg(actual_delivery_days) AS avg_delivery_days,
       avg(haversine_distance_km) AS avg_distance_km
FROM delivery_fact
WHERE shipping_route IS NOT NULL
GROUP BY 1
