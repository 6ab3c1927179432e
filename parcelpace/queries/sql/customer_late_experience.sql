-- uses: delivery_fact
SELECT customer_id, bool_or(is_late) AS had_late_experience, count(*) AS total_orders,
       count(DISTINCT order_id) AS distinct_orders
FROM delivery_fact
WHERE customer_id IS NOT NULL
GROUP BY 1
