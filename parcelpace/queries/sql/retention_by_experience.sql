-- uses: customer_late_experience
WITH cells AS (
    SELECT unit, unnest(['had_late', 'never_late', 'all']) AS cohort
    FROM (VALUES ('rows'), ('orders')) units (unit)
), members AS (
    SELECT unit, purchases,
           unnest([CASE WHEN had_late_experience THEN 'had_late' ELSE 'never_late' END, 'all'])
               AS cohort
    FROM (SELECT had_late_experience, unnest(['rows', 'orders']) AS unit,
                 unnest([total_orders, distinct_orders]) AS purchases
          FROM customer_late_experience)
)
SELECT unit, cohort, count(purchases) AS customers,
       count(*) FILTER (purchases = 1) AS one_time_customers,
       count(*) FILTER (purchases > 1) AS repeat_customers,
       one_time_customers / nullif(customers, 0) * 100 AS one_time_pct,
       repeat_customers / nullif(customers, 0) * 100 AS repeat_pct, avg(purchases) AS avg_orders
FROM cells LEFT JOIN members USING (unit, cohort)
GROUP BY 1, 2
