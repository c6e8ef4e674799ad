-- needs: order_lines_clean, run_rates, silver_orders, stg_shipping, fct_shipping_performance
SELECT shipping_mode, count(*) AS orders, count(*) FILTER (WHERE is_on_time) AS on_time,
  count(*) FILTER (WHERE late_delivery_risk = 1) AS late,
  count(*) FILTER (WHERE delivery_status = 'Shipping canceled') AS canceled,
  (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS on_time_rate,
  avg(shipping_delay_days) AS avg_delay_days
FROM fct_shipping_performance GROUP BY 1
