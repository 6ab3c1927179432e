-- uses: parsed_orders
WITH verdicts (check_name, offends) AS (
    SELECT 'items_repeated', row_number() OVER (PARTITION BY i) > 1 FROM order_items i
    UNION ALL SELECT 'reviews_repeated', row_number() OVER (PARTITION BY r) > 1 FROM order_reviews r
    UNION ALL SELECT 'orders_without_items', order_id NOT IN (SELECT order_id FROM order_items)
              FROM shop_orders
    UNION ALL SELECT 'orders_without_reviews', order_id NOT IN (SELECT order_id FROM order_reviews)
              FROM shop_orders
    UNION ALL SELECT 'orders_many_reviews',
                     order_id IN (SELECT order_id FROM order_reviews
                                  GROUP BY 1 HAVING count(DISTINCT review_id) > 1)
              FROM shop_orders
    UNION ALL SELECT 'orders_unknown_customer',
                     (customer_id IN (SELECT customer_id FROM shop_customers)) IS NOT TRUE
              FROM shop_orders
    UNION ALL SELECT 'items_unknown_order', order_id NOT IN (SELECT order_id FROM shop_orders)
              FROM order_items
    UNION ALL SELECT 'items_unknown_seller',
                     (seller_id IN (SELECT seller_id FROM sellers)) IS NOT TRUE
              FROM order_items
    UNION ALL SELECT 'items_unknown_product',
                     (product_id IN (SELECT product_id FROM products)) IS NOT TRUE
              FROM order_items
    UNION ALL SELECT 'reviews_unknown_order', order_id NOT IN (SELECT order_id FROM shop_orders)
              FROM order_reviews
    UNION ALL SELECT 'customers_unknown_zip',
                     (customer_zip_code_prefix
                      IN (SELECT geolocation_zip_code_prefix FROM geolocation)) IS NOT TRUE
              FROM shop_customers
    UNION ALL SELECT 'sellers_unknown_zip',
                     (seller_zip_code_prefix
                      IN (SELECT geolocation_zip_code_prefix FROM geolocation)) IS NOT TRUE
              FROM sellers
    UNION ALL SELECT 'products_untranslated',
                     product_category_name IS NOT NULL AND product_category_name_english IS NULL
              FROM products LEFT JOIN category_translation USING (product_category_name)
    UNION ALL SELECT 'reviews_score_range', review_score NOT BETWEEN 1 AND 5 FROM order_reviews
    UNION ALL SELECT 'orders_bad_delivery_time',
                     order_status = 'delivered'
                     AND (order_delivered_customer_date >= order_purchase_timestamp) IS NOT TRUE
              FROM parsed_orders
), checks AS (
    SELECT unnest([
        'items_repeated', 'reviews_repeated', 'orders_without_items', 'orders_without_reviews',
        'orders_many_reviews', 'orders_unknown_customer', 'items_unknown_order',
        'items_unknown_seller', 'items_unknown_product', 'reviews_unknown_order',
        'customers_unknown_zip', 'sellers_unknown_zip', 'products_untranslated',
        'reviews_score_range', 'orders_bad_delivery_time']) AS check_name
)
SELECT c.check_name, count(v.check_name) AS rows_checked, count(*) FILTER (offends) AS violations
FROM checks c LEFT JOIN verdicts v ON v.check_name = c.check_name
GROUP BY 1
