-- uses: latest_reviews
SELECT * FROM latest_reviews
