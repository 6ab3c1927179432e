-- uses: trimmed_items
SELECT * EXCLUDE (review_comment_title, review_comment_message, typical, half_chord),
       2 * 6371 * asin(CASE WHEN half_chord > 1 THEN 1 ELSE half_chord END)
           AS haversine_distance_km,
       seller_state || ' -> ' || customer_state AS shipping_route
FROM (SELECT *, sqrt(sin(radians(customer_lat - seller_lat) / 2) ^ 2
                     + cos(radians(seller_lat)) * cos(radians(customer_lat))
                       * sin(radians(customer_lng - seller_lng) / 2) ^ 2) AS half_chord
      FROM trimmed_items)
