-- uses: time_texts
SELECT o.order_id, o.customer_id, o.order_status,
       bought.moment AS order_purchase_timestamp,
       approved.moment AS order_approved_at,
       handed.moment AS order_delivered_carrier_date,
       arrived.moment AS order_delivered_customer_date,
       promised.moment AS order_estimated_delivery_date,
       len(list_filter([bought.is_malformed, approved.is_malformed, handed.is_malformed,
                        arrived.is_malformed, promised.is_malformed], lambda bad: bad))::INTEGER
           AS malformed_values
FROM shop_orders o
LEFT JOIN time_texts bought ON bought.text = o.order_purchase_timestamp
LEFT JOIN time_texts approved ON approved.text = o.order_approved_at
LEFT JOIN time_texts handed ON handed.text = o.order_delivered_carrier_date
LEFT JOIN time_texts arrived ON arrived.text = o.order_delivered_customer_date
LEFT JOIN time_texts promised ON promised.text = o.order_estimated_delivery_date
