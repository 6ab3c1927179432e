-- uses: timed_rows
WITH items AS (
    SELECT * EXCLUDE (product_category_name, product_weight_g, product_length_cm,
                      product_height_cm, product_width_cm, is_malformed)
             REPLACE (
                 coalesce(customer_lat, median(customer_lat) FILTER (customer_state IS NOT NULL)
                                            OVER destination) AS customer_lat,
                 coalesce(customer_lng, median(customer_lng) FILTER (customer_state IS NOT NULL)
                                            OVER destination) AS customer_lng,
                 coalesce(seller_lat, median(seller_lat) FILTER (seller_state IS NOT NULL)
                                          OVER origin) AS seller_lat,
                 coalesce(seller_lng, median(seller_lng) FILTER (seller_state IS NOT NULL)
                                          OVER origin) AS seller_lng)
    FROM timed_rows
    WHERE order_status = 'delivered'
    WINDOW destination AS (PARTITION BY customer_state), origin AS (PARTITION BY seller_state)
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
                               ORDER BY review_creation_date DESC NULLS FIRST, review_id DESC) = 1
)
SELECT *, coalesce(review_score <= 2, false) AS is_bad_review,
       year(order_purchase_timestamp)::INTEGER AS order_year,
       'Q' || quarter(order_purchase_timestamp) || '-' || order_year AS order_quarter,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       seller_state || ' → ' || customer_state AS shipping_route
FROM items
WHERE actual_delivery_days
      <= (SELECT round(quantile_cont(actual_delivery_days, 0.995), 6) FROM items)
