-- uses: overall_late_rate
SELECT product_category_name,
       CASE WHEN product_weight_g >= 5000 THEN 'heavy' WHEN product_weight_g >= 1000 THEN 'medium'
            ELSE 'light' END AS weight_band,
       count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       late_orders / total_orders * 100 AS late_rate_pct,
       late_rate_pct / (SELECT nullif(overall_late_pct, 0) FROM overall_late_rate) AS relative_risk,
       avg(delivery_delay) AS avg_delay
FROM delivery_fact
WHERE product_category_name IS NOT NULL AND product_weight_g IS NOT NULL
GROUP BY 1, 2
