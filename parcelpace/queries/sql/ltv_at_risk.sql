-- uses: retention_by_experience
SELECT unit, max(customers) FILTER (cohort = 'had_late') AS affected_customers,
       max(avg_orders) FILTER (cohort = 'had_late') AS avg_orders_late,
       max(avg_orders) FILTER (cohort = 'never_late') AS avg_orders_never_late,
       avg_orders_never_late - avg_orders_late AS order_gap,
       (1 - avg_orders_late / avg_orders_never_late) * 100 AS relative_drop_pct,
       order_gap * 50 AS loss_per_customer,
       loss_per_customer * affected_customers AS total_ltv_at_risk
FROM retention_by_experience
GROUP BY 1
