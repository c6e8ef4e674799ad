-- needs: order_lines_clean, run_rates, silver_orders
SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders,
  sum(order_value_usd) AS usd, sum(order_value_gbp) AS gbp, sum(order_value_eur) AS eur
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1
