-- uses: delivery_fact
WITH dated AS (
    SELECT *, date_trunc('month', order_purchase_timestamp) AS month_start
    FROM delivery_fact WHERE delivery_delay IS NOT NULL
), history AS (
    SELECT months.month_start, shipping_route, delivery_delay, count(*) OVER route AS n,
           rank() OVER (route ORDER BY delivery_delay DESC) - 1 AS later
    FROM (SELECT DISTINCT month_start FROM dated) AS months
    JOIN dated ON order_purchase_timestamp < months.month_start
              AND order_delivered_customer_date < months.month_start
    WINDOW route AS (PARTITION BY months.month_start, shipping_route)
), learned AS (
    SELECT month_start, shipping_route, min(delivery_delay) AS buffer_days
    FROM history WHERE n >= 50 AND later * 20 < n GROUP BY 1, 2
), replayed AS (
    SELECT strftime(month_start, '%Y-%m') AS order_month, delivery_delay,
           unnest(['none', 'regional', 'route']) AS policy,
           unnest([0, CASE WHEN region_name IN ('North', 'Northeast') THEN 3 ELSE 0 END,
                   coalesce(buffer_days, 0)]) AS buffer
    FROM dated
    LEFT JOIN learned USING (month_start, shipping_route)
    LEFT JOIN state_regions ON state_code = customer_state
)
SELECT order_month, policy, count(*) AS total_orders,
       count(*) FILTER (delivery_delay > buffer) AS late_orders,
       late_orders / total_orders * 100 AS late_rate_pct,
       avg(buffer) AS avg_buffer_days, avg(abs(delivery_delay - buffer)) AS mean_abs_error_days
FROM replayed
GROUP BY 1, 2
