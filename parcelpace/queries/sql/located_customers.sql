-- uses: zip_centroids
SELECT c.*,
       coalesce(geolocation_lat, median(geolocation_lat) FILTER (customer_state IS NOT NULL)
                                     OVER state) AS customer_lat,
       coalesce(geolocation_lng, median(geolocation_lng) FILTER (customer_state IS NOT NULL)
                                     OVER state) AS customer_lng
FROM shop_customers c
LEFT JOIN zip_centroids ON geolocation_zip_code_prefix = customer_zip_code_prefix
WINDOW state AS (PARTITION BY customer_state)
