-- needs: order_lines_clean, run_rates, silver_orders
SELECT CASE grouping(order_year, market, order_region)
         WHEN 0 THEN 'market_region_year' WHEN 1 THEN 'market_year' WHEN 3 THEN 'year' ELSE 'total' END AS level,
  market, order_region, order_year, count(*) AS orders, sum(order_value_usd) AS revenue_usd
FROM silver_orders GROUP BY ROLLUP (order_year, market, order_region)
