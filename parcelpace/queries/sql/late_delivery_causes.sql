-- uses: delivery_fact
WITH spans AS (
    SELECT *, epoch(order_approved_at - order_purchase_timestamp) AS approval,
           epoch(order_delivered_carrier_date - order_approved_at) AS dispatch,
           epoch(order_delivered_customer_date - order_delivered_carrier_date) AS transit
    FROM delivery_fact
    WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
), norms AS (
    SELECT shipping_route, [median(approval), median(dispatch), median(transit)] AS of_route
    FROM spans WHERE NOT is_late GROUP BY 1 HAVING count(*) >= 50
), judged AS (
    SELECT *, coalesce(of_route, (SELECT [median(approval), median(dispatch), median(transit)]
                                  FROM spans WHERE NOT is_late)) AS norm
    FROM spans LEFT JOIN norms USING (shipping_route)
    WHERE is_late
)
SELECT order_id, order_item_id, seller_id, shipping_route, delivery_delay,
       CASE WHEN of_route IS NULL THEN 'network' ELSE 'route' END AS norm_level,
       (approval - norm[1]) / 3600 AS approval_excess_hours,
       (dispatch - norm[2]) / 3600 AS dispatch_excess_hours,
       (transit - norm[3]) / 3600 AS transit_excess_hours,
       CASE WHEN approval_excess_hours >= greatest(dispatch_excess_hours, transit_excess_hours)
                THEN 'approval'
            WHEN dispatch_excess_hours >= transit_excess_hours THEN 'dispatch'
            WHEN dispatch_excess_hours < transit_excess_hours THEN 'transit' END AS main_cause
FROM judged
