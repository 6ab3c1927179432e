-- uses: delivery_fact
SELECT year(order_purchase_timestamp)::INTEGER AS order_year,
       count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       round_even(avg(delivery_delay::DOUBLE) * 100, 0) / 100 + 0.0 AS avg_delay_days,
       round_even(late_orders / total_orders * 100 * 100, 0) / 100 AS late_rate_pct
FROM delivery_fact
GROUP BY 1
