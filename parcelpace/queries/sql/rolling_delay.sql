-- uses: monthly_delay
SELECT *, (lag(avg_delay_days, 2) OVER in_order + lag(avg_delay_days) OVER in_order
           + avg_delay_days) / 3 AS rolling_avg_delay
FROM monthly_delay
WINDOW in_order AS (ORDER BY order_month)
