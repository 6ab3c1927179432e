-- uses: parsed_orders
SELECT * EXCLUDE (malformed_values) FROM parsed_orders WHERE malformed_values = 0
