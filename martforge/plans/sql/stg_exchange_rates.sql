-- needs: order_lines_clean, run_rates, silver_orders
SELECT DISTINCT processed_at AS rate_date,
  CASE WHEN sales <> 0 THEN order_value_usd / sales END AS usd_rate,
  CASE WHEN sales <> 0 THEN order_value_gbp / sales END AS gbp_rate,
  CASE WHEN sales <> 0 THEN order_value_eur / sales END AS eur_rate
FROM silver_orders WHERE sales IS NOT NULL
