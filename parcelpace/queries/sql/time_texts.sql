-- Every distinct time text in the sources, with the time it names or whether it is malformed.
WITH texts AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_updates)
    UNION SELECT shipping_limit_date FROM order_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp]) FROM order_reviews
), parsed AS (
    SELECT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS candidate FROM texts WHERE text <> ''
)
SELECT text,
       CASE WHEN strftime(candidate, '%Y-%m-%d %H:%M:%S') = text
             AND length(text) = 19 AND year(candidate) >= 1 THEN candidate END AS moment,
       moment IS NULL AS is_malformed
FROM parsed
