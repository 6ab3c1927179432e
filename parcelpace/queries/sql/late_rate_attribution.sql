-- uses: delivery_fact
WITH cells AS (
    SELECT year(order_purchase_timestamp)::INTEGER AS order_year, shipping_route,
           count(*) AS volume, avg(is_late::DOUBLE) * 100 AS rate
    FROM delivery_fact
    WHERE shipping_route IS NOT NULL
    GROUP BY 1, 2
), years AS (
    SELECT order_year, sum(volume) AS volume, sum(volume * rate) / sum(volume) AS rate
    FROM cells
    GROUP BY 1
), pairs AS (
    SELECT coalesce(b.order_year, a.order_year + 1) AS order_year,
           coalesce(b.shipping_route, a.shipping_route) AS shipping_route,
           coalesce(a.volume, 0) AS earlier_orders, coalesce(b.volume, 0) AS total_orders,
           a.rate AS earlier_late_pct, b.rate AS late_rate_pct
    FROM cells a
    FULL JOIN cells b ON b.shipping_route = a.shipping_route AND b.order_year = a.order_year + 1
)
SELECT p.*,
       (total_orders / later.volume - earlier_orders / earlier.volume)
       * (list_avg([earlier_late_pct, late_rate_pct]) - (earlier.rate + later.rate) / 2)
           AS mix_points,
       (total_orders / later.volume + earlier_orders / earlier.volume) / 2
       * coalesce(late_rate_pct - earlier_late_pct, 0) AS rate_points
FROM pairs p
JOIN years later ON later.order_year = p.order_year
JOIN years earlier ON earlier.order_year = p.order_year - 1
