-- uses: aggregated_summary
SELECT view_name, group_label, sum(total_orders)::BIGINT AS total_orders,
       sum(late_orders)::BIGINT AS late_orders, sum(bad_reviews)::BIGINT AS bad_reviews,
       count(*) FILTER (high_risk_seller = 'High Risk') AS high_risk_cells,
       round_even(sum(late_orders) / sum(total_orders) * 100 * 100, 0) / 100 AS late_rate_pct,
       round_even(sum(bad_reviews) / sum(total_orders) * 100 * 100, 0) / 100 AS bad_review_rate
FROM (SELECT *, unnest(['quarter', 'seller_state', 'seller']) AS view_name,
             unnest([order_quarter, seller_state, seller_id]) AS group_label
      FROM aggregated_summary)
GROUP BY 1, 2
