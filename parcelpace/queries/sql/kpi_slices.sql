-- uses: delivery_fact
SELECT grouping(order_year, quarter_number, seller_state, customer_state,
                product_category_name)::INTEGER AS slice_id,
       order_year, quarter_number, seller_state, customer_state, product_category_name,
       count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
       late_orders / total_orders * 100 AS late_rate_pct,
       avg(delivery_delay) AS avg_delay_days, avg(review_score) AS avg_review_score,
       avg(review_score) FILTER (NOT is_late) - avg(review_score) FILTER (is_late)
           AS satisfaction_gap
FROM (SELECT *, year(order_purchase_timestamp)::INTEGER AS order_year,
             quarter(order_purchase_timestamp)::INTEGER AS quarter_number
      FROM delivery_fact)
GROUP BY CUBE (order_year, quarter_number, seller_state, customer_state, product_category_name)
HAVING total_orders > 0
   AND (seller_state IS NOT NULL OR grouping(seller_state) = 1)
   AND (customer_state IS NOT NULL OR grouping(customer_state) = 1)
   AND (product_category_name IS NOT NULL OR grouping(product_category_name) = 1)
