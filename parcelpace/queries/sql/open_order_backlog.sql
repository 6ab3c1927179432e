-- uses: parsed_orders
WITH open_days AS (
    SELECT customer_state, order_estimated_delivery_date::DATE AS due,
           unnest(generate_series(
               order_purchase_timestamp::DATE,
               least(order_delivered_customer_date::DATE - 1,
                     (SELECT max(order_purchase_timestamp)::DATE FROM parsed_orders)),
               INTERVAL 1 DAY))::DATE AS backlog_date
    FROM parsed_orders JOIN shop_customers USING (customer_id)
    WHERE customer_state IS NOT NULL
      AND (order_status IN ('canceled', 'unavailable')
           OR order_status = 'delivered' AND order_delivered_customer_date IS NULL) IS NOT TRUE
)
SELECT customer_state, backlog_date, count(*) AS open_orders,
       count(*) FILTER (due <= backlog_date) AS overdue_orders
FROM open_days
GROUP BY 1, 2
