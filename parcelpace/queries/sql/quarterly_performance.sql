-- uses: delivery_fact
SELECT year(order_purchase_timestamp) || 'Q' || quarter(order_purchase_timestamp) AS order_quarter,
       count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       avg(delivery_delay) AS avg_delay_days,
       round_even(late_orders / total_orders * 100 * 100, 0) / 100 AS late_rate_pct
FROM delivery_fact
GROUP BY 1
HAVING total_orders > 100
