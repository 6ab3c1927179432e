-- uses: delivery_fact
WITH weeks AS (
    SELECT customer_state, date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
           count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (is_late) AS late
    FROM delivery_fact
    WHERE customer_state IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT w.*, sum(b.n) AS base_n, sum(b.late) AS base_late,
           (w.late + base_late) / (w.n + base_n) AS pooled
    FROM weeks w
    LEFT JOIN weeks b ON b.customer_state = w.customer_state
                     AND w.week_start - b.week_start BETWEEN 1 AND 56
    GROUP BY 1, 2, 3, 4
)
SELECT customer_state, week_start, n AS order_count, late AS late_order_count,
       late / n * 100 AS late_rate_pct, base_late / base_n * 100 AS baseline_late_pct,
       (late / n - base_late / base_n)
       / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / base_n)), 0) AS z_score,
       coalesce(z_score > 3 AND late >= 5, false) AS is_alarm
FROM compared
