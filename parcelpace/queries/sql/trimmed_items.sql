-- uses: delivered_items
SELECT * FROM delivered_items
WHERE actual_delivery_days
      <= (SELECT round(quantile_cont(actual_delivery_days, 0.995), 6) FROM delivered_items)
