-- uses: delivery_fact
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (is_late) AS late_order_count,
       count(*) AS item_rows,
       count(DISTINCT order_id) FILTER (seller_count > 1) AS multi_seller_orders,
       late_order_count / order_count * 100 AS order_late_pct,
       avg(is_late::DOUBLE) * 100 AS item_late_pct
FROM (SELECT *, count(DISTINCT seller_id) OVER (PARTITION BY order_id) AS seller_count
      FROM delivery_fact)
GROUP BY 1
