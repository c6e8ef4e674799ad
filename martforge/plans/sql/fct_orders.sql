-- needs: order_lines_clean, run_rates, silver_orders, stg_orders, stg_customers, dim_customers
SELECT o.order_id, o.customer_id, o.order_status, o.order_region, o.order_country, o.order_city,
  o.market, o.sales, o.order_quantity, o.discount, o.profit, o.order_value_usd, o.order_value_gbp,
  o.order_value_eur, o.order_date, o.order_month, o.order_quarter, o.order_year, o.is_weekend,
  o.delivery_status, o.late_delivery_risk, o.shipping_mode, d.customer_segment, d.lifetime_value_usd
FROM stg_orders o LEFT JOIN dim_customers d ON o.customer_id = d.customer_id
