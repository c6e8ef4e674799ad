-- needs: order_lines_clean, run_rates, silver_orders, silver_returns, silver_complaints, silver_stores, stg_orders, stg_customers, stg_products, stg_shipping, stg_order_returns, stg_customer_complaints, stg_store_regions, stg_exchange_rates, dim_customers, dim_products, dim_stores, fct_orders, fct_returns, fct_shipping_performance
SELECT 'stg_orders' AS table_name, count(*) AS "rows" FROM stg_orders
UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
UNION ALL SELECT 'stg_products', count(*) FROM stg_products
UNION ALL SELECT 'stg_shipping', count(*) FROM stg_shipping
UNION ALL SELECT 'stg_order_returns', count(*) FROM stg_order_returns
UNION ALL SELECT 'stg_customer_complaints', count(*) FROM stg_customer_complaints
UNION ALL SELECT 'stg_store_regions', count(*) FROM stg_store_regions
UNION ALL SELECT 'stg_exchange_rates', count(*) FROM stg_exchange_rates
UNION ALL SELECT 'customer_snapshot', count(DISTINCT order_customer_id) + max(CASE WHEN order_customer_id IS NULL THEN 1 ELSE 0 END) FROM silver_orders
UNION ALL SELECT 'product_snapshot', count(DISTINCT product_card_id) + max(CASE WHEN product_card_id IS NULL THEN 1 ELSE 0 END) FROM silver_orders
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_stores', count(*) FROM dim_stores
UNION ALL SELECT 'dim_dates', 3650
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
UNION ALL SELECT 'fct_returns', count(*) FROM fct_returns
UNION ALL SELECT 'fct_shipping_performance', count(*) FROM fct_shipping_performance
