-- needs: order_lines_clean, run_rates, silver_orders
SELECT order_id::VARCHAR AS order_id, shipping_mode, delivery_status, late_delivery_risk,
  days_for_shipping_real AS days_shipping_real, days_for_shipment_scheduled AS days_shipping_scheduled,
  days_for_shipping_real - days_for_shipment_scheduled AS shipping_delay_days,
  coalesce(
    CASE WHEN regexp_full_match(shipping_date_dateorders, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') END,
    CASE WHEN regexp_full_match(shipping_date_dateorders, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(shipping_date_dateorders, '%Y-%m-%d %H:%M:%S') END) AS shipping_date,
  order_date
FROM silver_orders
