-- uses: time_texts
WITH fields AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                   'order_delivered_customer_date', 'order_estimated_delivery_date']) AS field,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM (SELECT DISTINCT * FROM order_updates)
)
SELECT update_id, order_id, changed_at, order_status,
       CASE WHEN bool_or(is_malformed) THEN 'quarantined' ELSE 'accepted' END AS outcome,
       string_agg(field, ',' ORDER BY place) FILTER (is_malformed) AS bad_columns
FROM fields LEFT JOIN time_texts USING (text)
GROUP BY 1, 2, 3, 4
