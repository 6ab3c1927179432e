-- uses: merged_orders
SELECT column_name, row_count, row_count - filled AS null_count,
       null_count / nullif(row_count, 0) * 100 AS null_pct,
       null_count * 5 > row_count * 4 AS mostly_missing
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM merged_orders)
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
