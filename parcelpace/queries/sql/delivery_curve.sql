-- uses: parsed_orders
WITH spans AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, order_status,
           order_delivered_customer_date IS NOT NULL AS has_arrived,
           floor(epoch(coalesce(order_delivered_customer_date,
                                max(order_purchase_timestamp) OVER () - INTERVAL 1 DAY)
                       - order_purchase_timestamp) / 86400)::BIGINT AS day
    FROM parsed_orders
), days AS (
    SELECT order_month, day,
           (sum(count(*)) OVER (PARTITION BY order_month ORDER BY day DESC))::BIGINT
               AS waiting_orders,
           count(*) FILTER (has_arrived) AS delivered_orders
    FROM spans
    WHERE day >= 0
      AND CASE WHEN has_arrived THEN order_status = 'delivered'
               ELSE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped') END
    GROUP BY 1, 2
)
SELECT *, (1 - product(1 - delivered_orders / waiting_orders)
                   OVER (PARTITION BY order_month ORDER BY day)) * 100 AS delivered_pct
FROM days
