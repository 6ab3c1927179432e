-- uses: delivery_fact
WITH first_orders AS (
    SELECT is_late, count(*) OVER (PARTITION BY customer_id) AS order_count
    FROM (SELECT DISTINCT customer_id, order_id, order_purchase_timestamp, is_late
          FROM delivery_fact WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY order_purchase_timestamp, order_id) = 1
)
SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS first_order_status,
       count(*) AS customers, count(*) FILTER (order_count = 1) AS churned_customers,
       churned_customers / customers * 100 AS churn_rate_pct
FROM first_orders
GROUP BY 1
