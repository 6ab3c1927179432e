-- uses: delivery_fact
SELECT seller_state, customer_state, year(order_purchase_timestamp)::INTEGER AS order_year,
       'Q' || quarter(order_purchase_timestamp) || '-' || year(order_purchase_timestamp)
           AS order_quarter,
       seller_id, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       round_even(avg(delivery_delay::DOUBLE) * 100, 0) / 100 + 0.0 AS avg_delay_days,
       round_even(avg(review_score::DOUBLE) * 1000, 0) / 1000 AS avg_review_score,
       count(*) FILTER (review_score = 1) AS bad_reviews,
       avg(haversine_distance_km) AS avg_distance_km,
       round_even(late_orders / total_orders * 100 * 100, 0) / 100 AS late_rate_pct,
       round_even(bad_reviews / total_orders * 100 * 100, 0) / 100 AS bad_review_rate,
       CASE WHEN late_rate_pct > 13 THEN 'High Risk' ELSE 'Normal' END AS high_risk_seller,
       any_value(shipping_route) AS shipping_route
FROM delivery_fact
WHERE shipping_route IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
