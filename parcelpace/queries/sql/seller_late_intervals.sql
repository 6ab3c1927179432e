-- uses: delivery_fact
WITH rates AS (
    SELECT seller_id, count(DISTINCT order_id) AS n,
           count(DISTINCT order_id) FILTER (is_late) AS late, late / n AS p, 1.96::DOUBLE AS z,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM delivery_fact
    WHERE seller_id IS NOT NULL
    GROUP BY 1
)
SELECT seller_id, n AS shipments, late AS late_shipments, p * 100 AS late_rate_pct,
       greatest((p + z * z / (2 * n) - margin) / (1 + z * z / n) * 100, 0) AS low_pct,
       least((p + z * z / (2 * n) + margin) / (1 + z * z / n) * 100, 100) AS high_pct,
       CASE WHEN low_pct > 13 THEN 'risky' WHEN high_pct < 13 THEN 'reliable'
            ELSE 'undecided' END AS verdict
FROM rates
