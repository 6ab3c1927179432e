-- uses: dispatch_latency
SELECT seller_id, count(*) AS total_orders, count(dispatch_hours) AS measured_orders,
       count(*) FILTER (breached_sla) AS breaches,
       count(dispatch_hours) FILTER (is_late) AS measured_late,
       count(*) FILTER (breached_sla AND is_late) AS late_breaches,
       breaches / nullif(measured_orders, 0) * 100 AS breach_rate_pct,
       late_breaches / nullif(measured_late, 0) * 100 AS late_breach_share_pct,
       median(dispatch_hours) AS median_dispatch_hours
FROM dispatch_latency
WHERE seller_id IS NOT NULL
GROUP BY 1
