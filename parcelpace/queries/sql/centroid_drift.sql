-- uses: zip_centroids
WITH typical AS (
    SELECT geolocation_zip_code_prefix,
           median(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS median_lat,
           median(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS median_lng
    FROM geolocation
    GROUP BY 1
)
SELECT *, 2 * 6371 * asin(sqrt(sin(radians(median_lat - geolocation_lat) / 2) ^ 2
                               + cos(radians(geolocation_lat)) * cos(radians(median_lat))
                                 * sin(radians(median_lng - geolocation_lng) / 2) ^ 2)) AS drift_km,
       coalesce(drift_km > 25, false) AS is_suspect
FROM zip_centroids JOIN typical USING (geolocation_zip_code_prefix)
