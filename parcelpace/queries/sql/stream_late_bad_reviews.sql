-- uses: order_lead_times
SELECT DISTINCT order_id, review_id, customer_id, delivery_delay, review_score
FROM shop_orders
JOIN order_lead_times USING (order_id, order_status)
JOIN order_reviews USING (order_id)
WHERE order_status = 'delivered' AND is_late AND review_score <= 2
