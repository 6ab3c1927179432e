-- uses: parsed_orders
SELECT order_id, order_status,
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::BIGINT
           AS actual_delivery_days,
       floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::BIGINT
           AS estimated_delivery_days,
       actual_delivery_days - estimated_delivery_days AS delivery_delay,
       coalesce(delivery_delay > 0, false) AS is_late,
       year(order_purchase_timestamp)::INTEGER AS order_year,
       order_year || 'Q' || quarter(order_purchase_timestamp) AS order_quarter,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_month
FROM parsed_orders
