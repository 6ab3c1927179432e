-- uses: aggregated_summary
WITH totals AS (
    SELECT seller_state, order_year, sum(total_orders)::BIGINT AS state_year_orders,
           sum(late_orders)::BIGINT AS state_year_late
    FROM aggregated_summary
    GROUP BY 1, 2
)
SELECT order_id, order_item_id, order_year,
       'Q' || quarter(order_purchase_timestamp) || '-' || order_year AS order_quarter,
       seller_id, seller_state, shipping_route, delivery_delay, review_score,
       CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS delivery_status,
       CASE WHEN review_score = 1 THEN '1-2 Star (Bad)' ELSE '3-5 Star (Good)' END AS review_tier,
       state_year_orders, state_year_late,
       state_year_late / state_year_orders * 100 AS state_year_late_pct
FROM (SELECT *, year(order_purchase_timestamp)::INTEGER AS order_year FROM delivery_fact)
LEFT JOIN totals USING (seller_state, order_year)
