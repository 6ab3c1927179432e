-- uses: order_lead_times
SELECT order_delivered_customer_date::DATE AS delivery_date, customer_state,
       count(*) AS delivered_orders, count(*) FILTER (is_late) AS late_orders,
       late_orders / delivered_orders * 100 AS late_rate_pct, avg(delivery_delay) AS avg_delay_days
FROM parsed_orders
JOIN order_lead_times USING (order_id, order_status)
JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered' AND delivery_delay IS NOT NULL AND customer_state IS NOT NULL
GROUP BY 1, 2
