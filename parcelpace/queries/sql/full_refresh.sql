-- uses: aggregated_summary
SELECT stage, stage_number, row_count,
       CASE WHEN stage_number BETWEEN 3 AND 6
            THEN lag(row_count) OVER (ORDER BY stage_number) - row_count END AS rows_removed,
       CASE WHEN stage = 'trimmed'
            THEN (SELECT quantile_cont(actual_delivery_days, 0.995) FROM delivered_items)
       END AS cutoff_days
FROM (SELECT 'zip_centroids' AS stage, 1 AS stage_number, count(*) AS row_count FROM zip_centroids
      UNION ALL SELECT 'merged', 2, count(*) FROM merged_orders
      UNION ALL SELECT 'well_formed', 3, count(*) FROM well_formed_rows
      UNION ALL SELECT 'delivered', 4, count(*) FROM well_formed_rows
                WHERE order_status = 'delivered'
      UNION ALL SELECT 'deduplicated', 5, count(*) FROM delivered_items
      UNION ALL SELECT 'trimmed', 6, count(*) FROM trimmed_items
      UNION ALL SELECT 'orders_master', 7, least(count(*), 30000) FROM trimmed_items
      UNION ALL SELECT 'aggregated_summary', 8, count(*) FROM aggregated_summary)
