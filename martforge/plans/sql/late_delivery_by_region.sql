-- needs: order_lines_clean, run_rates, silver_orders
SELECT order_region, shipping_mode, count(*) AS orders,
  count(*) FILTER (WHERE late_delivery_risk = 1) AS late_orders,
  (count(*) FILTER (WHERE late_delivery_risk = 1))::DOUBLE / count(*) AS late_share,
  avg(days_for_shipping_real - days_for_shipment_scheduled) AS avg_delay_days
FROM silver_orders GROUP BY 1, 2
