-- uses: trimmed_items
SELECT * EXCLUDE (typical)
         REPLACE (coalesce(customer_lat, typical.customer_lat) AS customer_lat,
                  coalesce(customer_lng, typical.customer_lng) AS customer_lng,
                  coalesce(seller_lat, typical.seller_lat) AS seller_lat,
                  coalesce(seller_lng, typical.seller_lng) AS seller_lng)
FROM trimmed_items
