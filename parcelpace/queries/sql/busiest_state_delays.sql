-- uses: busiest_seller_states
SELECT order_id, order_item_id, seller_state, delivery_delay
FROM delivery_fact
WHERE seller_state IN (SELECT seller_state FROM busiest_seller_states)
