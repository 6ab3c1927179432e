-- uses: well_formed_rows
-- One row per delivered item before the trim, beside the coordinate medians of its two states.
SELECT * REPLACE (
           coalesce(product_weight_g, median(product_weight_g) OVER ()) AS product_weight_g,
           coalesce(product_length_cm, median(product_length_cm) OVER ()) AS product_length_cm,
           coalesce(product_height_cm, median(product_height_cm) OVER ()) AS product_height_cm,
           coalesce(product_width_cm, median(product_width_cm) OVER ()) AS product_width_cm),
       {customer_lat: median(customer_lat) FILTER (customer_state IS NOT NULL) OVER destination,
        customer_lng: median(customer_lng) FILTER (customer_state IS NOT NULL) OVER destination,
        seller_lat: median(seller_lat) FILTER (seller_state IS NOT NULL) OVER origin,
        seller_lng: median(seller_lng) FILTER (seller_state IS NOT NULL) OVER origin} AS typical
FROM well_formed_rows
WHERE order_status = 'delivered'
WINDOW destination AS (PARTITION BY customer_state), origin AS (PARTITION BY seller_state)
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
                           ORDER BY review_creation_date DESC NULLS FIRST, review_id DESC) = 1
