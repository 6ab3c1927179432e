-- uses: zip_centroids translate_categories
SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
       CASE WHEN NOT isnan(i.freight_value) THEN i.freight_value END AS freight_value,
       c.* EXCLUDE (customer_id), s.* EXCLUDE (seller_id), p.* EXCLUDE (product_id),
       r.* EXCLUDE (order_id),
       home.geolocation_lat AS customer_lat, home.geolocation_lng AS customer_lng,
       shop.geolocation_lat AS seller_lat, shop.geolocation_lng AS seller_lng
FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN order_reviews r ON r.order_id = o.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN translate_categories p ON p.product_id = i.product_id
LEFT JOIN zip_centroids home ON home.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN zip_centroids shop ON shop.geolocation_zip_code_prefix = s.seller_zip_code_prefix
