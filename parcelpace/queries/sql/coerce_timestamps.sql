-- uses: parsed_orders
SELECT * EXCLUDE (customer_id, order_status) FROM parsed_orders
