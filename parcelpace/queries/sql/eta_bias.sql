-- uses: delivery_fact
SELECT region_name, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       avg(delivery_delay) AS mean_eta_error_days, avg(abs(delivery_delay)) AS mean_abs_error_days,
       avg(delivery_delay) FILTER (is_late) AS avg_days_late,
       late_orders / total_orders * 100 AS late_rate_pct
FROM delivery_fact JOIN state_regions ON state_code = customer_state
WHERE delivery_delay IS NOT NULL
GROUP BY 1
