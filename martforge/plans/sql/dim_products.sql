-- needs: order_lines_clean, run_rates, silver_orders, stg_products
SELECT *, CASE WHEN product_price < 50 THEN 'Budget'
               WHEN product_price BETWEEN 50 AND 200 THEN 'Mid-range'
               ELSE 'Premium' END AS price_tier
FROM stg_products
