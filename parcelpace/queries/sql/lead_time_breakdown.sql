-- uses: delivery_fact
SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS delivery_status,
       count(*) AS total_orders,
       avg(epoch(order_approved_at - order_purchase_timestamp)) / 3600 AS avg_approval_hours,
       avg(epoch(order_delivered_carrier_date - order_approved_at)) / 3600 AS avg_dispatch_hours,
       avg(epoch(order_delivered_customer_date - order_delivered_carrier_date)) / 3600
           AS avg_transit_hours,
       count(*) FILTER (order_delivered_carrier_date > order_approved_at + INTERVAL 48 HOUR)
           AS breaches,
       breaches / total_orders * 100 AS breach_share_pct
FROM delivery_fact
WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
GROUP BY 1
