-- uses: delivery_fact
SELECT seller_state, count(*) AS total_orders,
       round_even(avg(delivery_delay::DOUBLE) * 100, 0) / 100 + 0.0 AS avg_delay,
       round_even(avg(is_late::DOUBLE) * 100 * 100, 0) / 100 AS late_rate_pct,
       round_even(avg(haversine_distance_km) * 100, 0) / 100 AS avg_distance_km,
       row_number() OVER (ORDER BY avg(delivery_delay::DOUBLE) DESC NULLS LAST, seller_state)
           AS delay_rank,
       delay_rank <= 5 AS is_worst
FROM delivery_fact
WHERE seller_state IS NOT NULL
GROUP BY 1
