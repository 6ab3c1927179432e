-- uses: seller_scorecard
SELECT * EXCLUDE (is_risky),
       row_number() OVER (ORDER BY delay_rate_pct DESC, seller_id) AS seller_rank
FROM seller_scorecard
QUALIFY seller_rank <= 20
