-- needs: order_lines_clean, run_rates, silver_orders
SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS orders,
  count(*) FILTER (WHERE delivery_status = 'Late delivery') AS late_orders,
  (count(*) FILTER (WHERE delivery_status = 'Late delivery'))::DOUBLE / count(*) AS late_share,
  avg(days_for_shipping_real - days_for_shipment_scheduled) AS avg_delay_days
FROM silver_orders WHERE order_country = 'Canada' AND order_date IS NOT NULL GROUP BY 1
