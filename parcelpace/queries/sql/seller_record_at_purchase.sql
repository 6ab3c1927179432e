-- uses: delivery_fact
SELECT item.order_id, item.order_item_id, item.seller_id, item.is_late,
       count(earlier.order_id) AS prior_orders, count(*) FILTER (earlier.is_late) AS prior_late,
       round_even(prior_late / nullif(prior_orders, 0) * 100 * 100, 0) / 100 AS prior_late_pct,
       CASE WHEN prior_orders < 10 THEN 'Unrated' WHEN prior_late_pct > 13 THEN 'High Risk'
            ELSE 'Normal' END AS seller_standing
FROM delivery_fact AS item
LEFT JOIN delivery_fact AS earlier
       ON earlier.seller_id = item.seller_id
      AND earlier.order_purchase_timestamp < item.order_purchase_timestamp
      AND earlier.order_delivered_customer_date < item.order_purchase_timestamp
WHERE item.seller_id IS NOT NULL
GROUP BY 1, 2, 3, 4
