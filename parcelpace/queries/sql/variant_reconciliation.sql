-- uses: delivery_fact delivery_fact_lenient
SELECT coalesce(s.order_id, l.order_id) AS order_id,
       coalesce(s.order_item_id, l.order_item_id) AS order_item_id,
       CASE WHEN l.order_id IS NULL THEN 'only_standard'
            WHEN s.order_id IS NULL THEN 'only_lenient'
            ELSE 'other_review' END AS difference,
       s.review_id AS standard_review_id, l.review_id AS lenient_review_id,
       s.delivery_delay AS standard_delay, l.delivery_delay AS lenient_delay
FROM delivery_fact s
FULL JOIN delivery_fact_lenient l
       ON l.order_id = s.order_id AND l.order_item_id IS NOT DISTINCT FROM s.order_item_id
WHERE s.order_id IS NULL OR l.order_id IS NULL OR s.review_id IS DISTINCT FROM l.review_id
