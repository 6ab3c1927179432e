-- uses: delivery_fact
SELECT delivery_status, total_orders,
       total_orders / sum(total_orders) OVER () * 100 AS order_share_pct, bad_reviews,
       bad_reviews / total_orders * 100 AS bad_review_pct,
       bad_reviews / nullif(sum(bad_reviews) OVER (), 0) * 100 AS complaint_share_pct
FROM (SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS delivery_status,
             count(*) AS total_orders, count(*) FILTER (review_score <= 2) AS bad_reviews
      FROM delivery_fact
      GROUP BY 1)
