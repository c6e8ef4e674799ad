-- needs: order_lines_clean, run_rates, silver_orders
SELECT CASE WHEN product_price < 50 THEN 'Budget' WHEN product_price BETWEEN 50 AND 200 THEN 'Mid-range'
            ELSE 'Premium' END AS price_tier,
  category_name, count(*) AS orders, sum(order_value_usd) AS revenue_usd
FROM silver_orders GROUP BY 1, 2
