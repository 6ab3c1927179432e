-- uses: seller_pareto_curve
SELECT count(*) AS total_sellers, coalesce(max(cumulative_late), 0) AS total_late_orders,
       count(*) FILTER (in_focus) AS sellers_needed,
       coalesce(max(cumulative_late) FILTER (in_focus), 0) AS late_orders_covered,
       sellers_needed / nullif(total_sellers, 0) * 100 AS sellers_needed_pct
FROM seller_pareto_curve
