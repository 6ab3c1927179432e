-- uses: delivery_fact
SELECT order_id, order_item_id, shipping_route, haversine_distance_km, delivery_delay
FROM delivery_fact
