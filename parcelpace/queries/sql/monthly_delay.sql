-- uses: delivery_fact
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       avg(delivery_delay) AS avg_delay_days
FROM delivery_fact
GROUP BY 1
