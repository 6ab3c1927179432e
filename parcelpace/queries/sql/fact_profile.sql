-- uses: delivery_fact
SELECT count(*) AS fact_rows, count(*) FILTER (is_late) AS late_rows,
       min(year(order_purchase_timestamp))::INTEGER AS first_year,
       max(year(order_purchase_timestamp))::INTEGER AS last_year,
       count(haversine_distance_km) AS rows_with_distance,
       count(DISTINCT shipping_route) AS distinct_routes,
       (SELECT len([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) FROM delivery_fact))::INTEGER
           AS fact_columns
FROM delivery_fact
