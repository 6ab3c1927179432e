-- uses: merged_orders
SELECT * FROM merged_orders
ORDER BY order_id, order_item_id NULLS LAST, review_id NULLS LAST
LIMIT 5
