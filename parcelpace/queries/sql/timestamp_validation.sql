-- uses: time_texts
WITH checked AS (
    SELECT 'shop_orders' AS table_name, column_name, order_id, order_id AS row_ref, raw_value
    FROM shop_orders UNPIVOT (raw_value FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date))
    UNION
    SELECT 'order_items', 'shipping_limit_date', order_id, order_item_id::VARCHAR,
           shipping_limit_date
    FROM order_items
    UNION
    SELECT 'order_reviews', column_name, order_id, review_id, raw_value
    FROM order_reviews UNPIVOT (raw_value FOR column_name IN (
        review_creation_date, review_answer_timestamp))
)
SELECT * FROM checked WHERE raw_value IN (SELECT text FROM time_texts WHERE is_malformed)
