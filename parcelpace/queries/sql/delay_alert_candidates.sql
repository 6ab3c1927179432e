-- uses: parsed_orders
SELECT order_id, customer_id, order_status, hours_left,
       CASE WHEN hours_left < 0 THEN 'overdue' ELSE 'due_soon' END AS alert_type,
       order_delivered_carrier_date IS NOT NULL AS with_carrier
FROM (SELECT *, epoch(order_estimated_delivery_date - max(order_purchase_timestamp) OVER ()) / 3600
                    AS hours_left
      FROM parsed_orders)
WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
  AND order_delivered_customer_date IS NULL AND hours_left <= 48
