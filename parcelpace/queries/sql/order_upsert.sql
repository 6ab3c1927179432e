SELECT * EXCLUDE (update_id, changed_at), update_id AS last_update_id, changed_at AS last_changed_at
FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
