-- uses: delivery_fact
WITH observations AS (
    SELECT region_name, true AS is_inbound, is_late::DOUBLE AS late,
           CASE WHEN is_late THEN delivery_delay::DOUBLE END AS days_late,
           (review_score <= 2)::DOUBLE AS bad
    FROM delivery_fact JOIN state_regions ON state_code = customer_state
    UNION ALL BY NAME
    SELECT region_name, false AS is_inbound,
           (order_delivered_carrier_date > order_approved_at + INTERVAL 48 HOUR)::DOUBLE AS breach
    FROM delivery_fact JOIN state_regions ON state_code = seller_state
), against_network AS (
    SELECT *, late / nullif(avg(late) OVER (), 0) AS late_ratio,
           days_late / nullif(avg(days_late) OVER (), 0) AS days_ratio,
           bad / nullif(avg(bad) OVER (), 0) AS bad_ratio,
           breach / nullif(avg(breach) OVER (), 0) AS breach_ratio
    FROM observations
)
SELECT region_name, count(*) FILTER (is_inbound) AS total_orders,
       count(*) FILTER (late = 1) AS late_orders,
       count(*) FILTER (NOT is_inbound) AS outbound_orders, avg(late) * 100 AS late_rate_pct,
       avg(days_late) AS avg_days_late, avg(bad) * 100 AS bad_review_pct,
       avg(breach) * 100 AS dispatch_breach_pct,
       40 * (coalesce(sum(late_ratio), 0) + 20) / (count(late_ratio) + 20)
       + 20 * (coalesce(sum(days_ratio), 0) + 20) / (count(days_ratio) + 20)
       + 20 * (coalesce(sum(bad_ratio), 0) + 20) / (count(bad_ratio) + 20)
       + 20 * (coalesce(sum(breach_ratio), 0) + 20) / (count(breach_ratio) + 20) AS risk_index,
       row_number() OVER (ORDER BY risk_index DESC, region_name) AS risk_rank
FROM against_network
GROUP BY 1
