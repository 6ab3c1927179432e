-- uses: fact_profile overall_late_rate risky_seller_count
SELECT * EXCLUDE (fact_columns)
FROM fact_profile POSITIONAL JOIN overall_late_rate POSITIONAL JOIN risky_seller_count
