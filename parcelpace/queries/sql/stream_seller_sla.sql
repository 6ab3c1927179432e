-- uses: parsed_orders
SELECT seller_id, date_trunc('week', order_delivered_carrier_date)::DATE AS week_start,
       count(*) AS shipments,
       count(*) FILTER (order_delivered_carrier_date > order_approved_at + INTERVAL 48 HOUR)
           AS breaches,
       breaches / shipments * 100 AS breach_rate_pct
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
JOIN parsed_orders USING (order_id)
WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
GROUP BY 1, 2
