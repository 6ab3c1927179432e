-- uses: delivery_fact
SELECT seller_city, seller_state, count(*) AS total_orders,
       avg(delivery_delay::DOUBLE) AS avg_delay, avg(is_late::DOUBLE) * 100 AS late_rate_pct,
       row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, seller_city, seller_state)
           AS delay_rank,
       delay_rank <= 10 AS is_worst
FROM delivery_fact
WHERE seller_city IS NOT NULL AND seller_state IS NOT NULL
GROUP BY 1, 2
HAVING total_orders >= 50
