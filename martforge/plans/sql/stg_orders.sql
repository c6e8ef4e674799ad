-- needs: order_lines_clean, run_rates, silver_orders
SELECT order_id::VARCHAR AS order_id, order_customer_id::VARCHAR AS customer_id, order_status,
  order_region, order_country, order_city, order_state, market, sales,
  order_item_quantity AS order_quantity, order_item_discount AS discount,
  order_profit_per_order AS profit, benefit_per_order, order_value_usd, order_value_gbp,
  order_value_eur, order_date, order_month, order_quarter, order_year,
  CASE WHEN is_weekend THEN 'True' ELSE 'False' END AS is_weekend, delivery_status,
  late_delivery_risk, shipping_mode, processed_at
FROM silver_orders
