-- uses: delivery_fact
SELECT map_role, floor(lat * 2)::BIGINT AS lat_cell, floor(lng * 2)::BIGINT AS lng_cell,
       count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       late_orders / total_orders * 100 AS late_rate_pct, avg(delivery_delay) AS avg_delay
FROM (SELECT *, unnest(['seller', 'customer']) AS map_role,
             unnest([seller_lat, customer_lat]) AS lat, unnest([seller_lng, customer_lng]) AS lng
      FROM delivery_fact)
WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY 1, 2, 3
