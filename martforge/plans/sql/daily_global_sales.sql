-- needs: order_lines_clean, run_rates, silver_orders
SELECT order_date::DATE AS order_day, count(*) AS orders, sum(order_value_usd) AS sales_usd,
  avg(order_value_usd) AS avg_order_usd
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1
