-- uses: delivery_fact
SELECT period_label, count(*) AS n, avg(delay) AS mean_delay, stddev_samp(delay) AS stddev_delay,
       mean_delay - 1.96 * stddev_delay / sqrt(n) AS ci_low,
       mean_delay + 1.96 * stddev_delay / sqrt(n) AS ci_high,
       quantile_cont(delay, 0.1) AS p10, quantile_cont(delay, 0.25) AS p25,
       quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.75) AS p75,
       quantile_cont(delay, 0.9) AS p90, avg((delay < 0)::DOUBLE) * 100 AS early_pct,
       avg((delay = 0)::DOUBLE) * 100 AS on_day_pct, avg((delay > 0)::DOUBLE) * 100 AS late_pct
FROM (SELECT delivery_delay AS delay,
             unnest(['all', year(order_purchase_timestamp)::VARCHAR]) AS period_label
      FROM delivery_fact WHERE delivery_delay IS NOT NULL)
GROUP BY 1
