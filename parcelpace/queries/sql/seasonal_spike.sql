-- uses: delivery_fact
SELECT year(order_purchase_timestamp)::INTEGER AS order_year,
       count(*) FILTER (in_season) AS season_rows,
       count(*) FILTER (in_season AND is_late) AS season_late,
       count(*) FILTER (NOT in_season) AS other_rows,
       count(*) FILTER (NOT in_season AND is_late) AS other_late,
       season_late / nullif(season_rows, 0) * 100 AS season_late_pct,
       other_late / nullif(other_rows, 0) * 100 AS other_late_pct,
       season_late_pct / nullif(other_late_pct, 0) AS spike_ratio
FROM (SELECT *, strftime(order_purchase_timestamp, '%m-%d') BETWEEN '11-20' AND '12-24' AS in_season
      FROM delivery_fact)
GROUP BY 1
