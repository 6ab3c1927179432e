-- uses: delivery_fact
WITH counts AS (
    SELECT coalesce(region_name, 'Unknown') AS region_name, buffer_days, count(*) AS total_orders,
           count(*) FILTER (is_late) AS late_orders,
           count(*) FILTER (delivery_delay > buffer_days) AS buffered_late_orders
    FROM (SELECT *, CASE WHEN region_name IN ('North', 'Northeast') THEN 3 ELSE 0 END AS buffer_days
          FROM delivery_fact LEFT JOIN state_regions ON state_code = customer_state)
    GROUP BY 1, 2
)
SELECT *, late_orders / total_orders * 100 AS late_rate_pct,
       buffered_late_orders / total_orders * 100 AS buffered_late_rate_pct,
       sum(buffered_late_orders) OVER () / sum(total_orders) OVER () * 100 AS network_buffered_pct
FROM counts
