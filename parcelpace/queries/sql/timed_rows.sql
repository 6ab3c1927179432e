-- uses: merged_orders order_lead_times
-- The merged rows with order and item times parsed, lead times, and a mark on malformed rows.
SELECT m.* REPLACE (o.order_purchase_timestamp AS order_purchase_timestamp,
                    o.order_approved_at AS order_approved_at,
                    o.order_delivered_carrier_date AS order_delivered_carrier_date,
                    o.order_delivered_customer_date AS order_delivered_customer_date,
                    o.order_estimated_delivery_date AS order_estimated_delivery_date,
                    deadline.moment AS shipping_limit_date),
       l.actual_delivery_days, l.estimated_delivery_days, l.delivery_delay, l.is_late,
       o.malformed_values > 0 OR deadline.is_malformed IS TRUE AS is_malformed
FROM merged_orders m
JOIN parsed_orders o ON o.order_id = m.order_id
JOIN order_lead_times l ON l.order_id = m.order_id
LEFT JOIN time_texts deadline ON deadline.text = m.shipping_limit_date
