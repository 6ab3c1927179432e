-- uses: delivery_fact
-- The concentration curves of seller states, routes and rated sellers.
WITH counts AS (
    SELECT curve, member, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders
    FROM (SELECT is_late, unnest(['state', 'route', 'seller']) AS curve,
                 unnest([seller_state, shipping_route, seller_id]) AS member
          FROM delivery_fact)
    WHERE member IS NOT NULL
    GROUP BY 1, 2
    HAVING curve <> 'seller' OR total_orders >= 10
)
SELECT *, row_number() OVER worst_first AS late_rank,
       (sum(late_orders) OVER worst_first)::BIGINT AS cumulative_late,
       cumulative_late / nullif(sum(late_orders) OVER whole, 0) * 100 AS cumulative_late_pct,
       late_rank / count(*) OVER whole * 100 AS rank_pct,
       (cumulative_late - late_orders) * 5 < sum(late_orders) OVER whole * 4 AS in_focus
FROM counts
WINDOW whole AS (PARTITION BY curve),
       worst_first AS (PARTITION BY curve ORDER BY late_orders DESC, member)
