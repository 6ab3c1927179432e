-- uses: delivery_fact
SELECT avg(is_late::DOUBLE) * 100 AS overall_late_pct,
       CASE WHEN overall_late_pct < 5 THEN 'minor'
            WHEN overall_late_pct > 10 THEN 'severe'
            WHEN overall_late_pct IS NOT NULL THEN 'moderate' END AS severity
FROM delivery_fact
