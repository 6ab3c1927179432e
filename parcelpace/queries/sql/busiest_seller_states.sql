-- uses: delivery_fact
SELECT seller_state, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, seller_state) AS frequency_rank
FROM delivery_fact
WHERE seller_state IS NOT NULL
GROUP BY 1
QUALIFY frequency_rank <= 5
