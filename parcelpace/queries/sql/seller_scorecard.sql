-- uses: delivery_fact
SELECT seller_id, seller_state, seller_city, count(*) AS total_orders,
       count(*) FILTER (is_late) AS late_orders,
       round_even(avg(delivery_delay::DOUBLE) * 100, 0) / 100 + 0.0 AS avg_delay,
       round_even(avg(review_score::DOUBLE) * 100, 0) / 100 AS avg_review_score,
       round_even(late_orders / total_orders * 100 * 100, 0) / 100 AS delay_rate_pct,
       delay_rate_pct > 13 AS is_risky
FROM delivery_fact
WHERE seller_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING total_orders >= 10
