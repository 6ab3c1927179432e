SELECT geolocation_zip_code_prefix, count(*) AS point_count,
       avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS geolocation_lat,
       avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS geolocation_lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1
