-- needs: order_lines_clean, run_rates, silver_orders
SELECT customer_segment, date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders,
  sum(order_value_usd) AS revenue_usd
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
