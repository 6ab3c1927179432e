-- uses: delivery_fact
WITH judged AS (
    SELECT shipping_route, is_late, delivery_delay,
           count(*) OVER (PARTITION BY shipping_route) AS n,
           rank() OVER (PARTITION BY shipping_route ORDER BY delivery_delay DESC) - 1 AS later
    FROM delivery_fact
    WHERE shipping_route IS NOT NULL AND delivery_delay IS NOT NULL
)
SELECT shipping_route, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       min(delivery_delay) FILTER (later * 20 < n) AS buffer_days,
       arg_min(later, delivery_delay) FILTER (later * 20 < n) AS buffered_late_orders,
       buffered_late_orders / total_orders * 100 AS buffered_late_rate_pct
FROM judged
WHERE n >= 50
GROUP BY 1
