-- needs: order_lines_clean, run_rates, silver_orders, silver_returns, silver_complaints, silver_stores
SELECT 'RAW_ORDERS' AS table_name, count(*) AS "rows" FROM silver_orders
UNION ALL SELECT 'RAW_RETURNS', count(*) FROM silver_returns
UNION ALL SELECT 'RAW_COMPLAINTS', count(*) FROM silver_complaints
UNION ALL SELECT 'RAW_STORE_REGIONS', count(*) FROM silver_stores
