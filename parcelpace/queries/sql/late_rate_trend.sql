-- uses: yearly_performance
SELECT order_year, total_orders, late_rate_pct,
       round_even((late_rate_pct - earlier_rate) * 100, 0) / 100 + 0.0 AS change_points,
       CASE sign(change_points) WHEN 1 THEN 'deteriorating' WHEN -1 THEN 'improving'
                                WHEN 0 THEN 'stable' END AS direction,
       (total_orders - earlier_orders) / earlier_orders * 100 AS volume_growth_pct,
       CASE WHEN late_rate_pct < 5 THEN 'minor' WHEN late_rate_pct > 10 THEN 'severe'
            ELSE 'moderate' END AS severity
FROM (SELECT *, lag(late_rate_pct) OVER (ORDER BY order_year) AS earlier_rate,
             lag(total_orders) OVER (ORDER BY order_year) AS earlier_orders
      FROM yearly_performance)
