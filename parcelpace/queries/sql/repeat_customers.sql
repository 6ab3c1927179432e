-- uses: retention_by_experience
SELECT * EXCLUDE (cohort) FROM retention_by_experience WHERE cohort = 'all'
