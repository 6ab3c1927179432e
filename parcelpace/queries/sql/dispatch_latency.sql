-- uses: delivery_fact
SELECT order_id, order_item_id, seller_id, is_late,
       epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS dispatch_hours,
       dispatch_hours > 48 AS breached_sla,
       order_delivered_carrier_date > shipping_limit_date AS missed_shipping_limit
FROM delivery_fact
