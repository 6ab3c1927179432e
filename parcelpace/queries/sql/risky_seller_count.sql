-- uses: seller_scorecard
SELECT count(*) AS rated_sellers, count(*) FILTER (is_risky) AS risky_sellers FROM seller_scorecard
