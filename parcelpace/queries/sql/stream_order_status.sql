WITH sequenced AS (
    SELECT *, row_number() OVER history AS step, lag(order_status) OVER history AS earlier_status
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT order_id, count(*) AS update_count, last(order_status ORDER BY step) AS current_status,
       max(changed_at) AS last_changed_at,
       count(*) FILTER (step > 1 AND order_status IS DISTINCT FROM earlier_status)
           AS status_changes,
       min(changed_at) FILTER (order_status = 'shipped') AS first_shipped_at,
       min(changed_at) FILTER (order_status = 'delivered') AS first_delivered_at
FROM sequenced
GROUP BY 1
