-- uses: delivery_fact
SELECT place_level, customer_state, place, count(*) AS total_orders,
       count(*) FILTER (is_late) AS late_orders,
       late_orders / total_orders * 100 AS late_rate_pct,
       late_orders * 4 > total_orders AS is_hotspot
FROM (SELECT *, unnest(['state', 'city', 'route']) AS place_level,
             unnest([customer_state, customer_city, shipping_route]) AS place
      FROM delivery_fact)
WHERE customer_state IS NOT NULL AND place IS NOT NULL
GROUP BY 1, 2, 3
HAVING total_orders >= 50
