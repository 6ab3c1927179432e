-- uses: delivery_fact
WITH priced AS (
    SELECT shipping_route, is_late, freight_value AS paid,
           haversine_distance_km - avg(haversine_distance_km) OVER () AS km,
           product_weight_g - avg(product_weight_g) OVER () AS grams
    FROM delivery_fact
    WHERE shipping_route IS NOT NULL AND isfinite(freight_value)
      AND isfinite(haversine_distance_km) AND isfinite(product_weight_g)
), orthogonal AS (
    SELECT *, grams - km * coalesce(sum(grams * km) OVER () / nullif(sum(km * km) OVER (), 0), 0)
                  AS rest
    FROM priced
), fitted AS (
    SELECT *, avg(paid) OVER ()
              + km * coalesce(sum(paid * km) OVER () / nullif(sum(km * km) OVER (), 0), 0)
              + rest * coalesce(sum(paid * rest) OVER () / nullif(sum(rest * rest) OVER (), 0), 0)
                  AS due
    FROM orthogonal
)
SELECT shipping_route, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       sum(paid) AS total_freight, coalesce(sum(paid) FILTER (is_late), 0) AS late_freight,
       sum(due) AS expected_freight,
       CASE WHEN expected_freight >= 0.01 THEN total_freight / expected_freight END AS cost_ratio
FROM fitted
GROUP BY 1
