-- uses: order_lead_times
SELECT * FROM order_lead_times
WHERE order_status = 'delivered'
QUALIFY actual_delivery_days <= round(quantile_cont(actual_delivery_days, 0.995) OVER (), 6)
