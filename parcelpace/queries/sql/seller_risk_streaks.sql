-- uses: delivery_fact
WITH rated AS (
    SELECT seller_id, date_trunc('quarter', order_purchase_timestamp) AS begins,
           round_even(avg(is_late::DOUBLE) * 100 * 100, 0) / 100 > 13 AS is_risky
    FROM delivery_fact
    WHERE seller_id IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 10
), longest AS (
    SELECT seller_id, count(*) AS length, min(begins) AS begins
    FROM (SELECT *, begins - to_quarters(
                     (row_number() OVER (PARTITION BY seller_id ORDER BY begins))::INTEGER) AS run
          FROM rated WHERE is_risky)
    GROUP BY seller_id, run
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, min(begins)) = 1
)
SELECT seller_id, count(*) AS rated_quarters, count(*) FILTER (is_risky) AS risky_quarters,
       coalesce(any_value(length), 0) AS longest_streak,
       any_value(year(longest.begins) || 'Q' || quarter(longest.begins)) AS streak_start
FROM rated LEFT JOIN longest USING (seller_id)
GROUP BY 1
