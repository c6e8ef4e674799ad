-- needs: order_lines_clean, run_rates, silver_orders, silver_returns, silver_stores, stg_orders, stg_customers, stg_products, stg_shipping, stg_order_returns, stg_store_regions, dim_customers, dim_products, dim_stores, fct_orders, fct_returns, fct_shipping_performance
WITH dim_dates AS (SELECT (DATE '2015-01-01' + i::INTEGER) AS date_id FROM range(3650) t(i)),
keys AS (
SELECT 'dim_customers' AS table_name, 'customer_id' AS "column", customer_id::VARCHAR AS v FROM dim_customers
  UNION ALL SELECT 'dim_products' AS table_name, 'product_id' AS "column", product_id::VARCHAR AS v FROM dim_products
  UNION ALL SELECT 'dim_stores' AS table_name, 'store_id' AS "column", store_id::VARCHAR AS v FROM dim_stores
  UNION ALL SELECT 'dim_dates' AS table_name, 'date_id' AS "column", date_id::VARCHAR AS v FROM dim_dates
  UNION ALL SELECT 'fct_orders' AS table_name, 'order_id' AS "column", order_id::VARCHAR AS v FROM fct_orders
  UNION ALL SELECT 'fct_returns' AS table_name, 'return_id' AS "column", return_id::VARCHAR AS v FROM fct_returns
  UNION ALL SELECT 'fct_shipping_performance' AS table_name, 'order_id' AS "column", order_id::VARCHAR AS v FROM fct_shipping_performance),
counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, v) AS n FROM keys),
tests AS (
  SELECT table_name, "column", 'not_null' AS test, count(*) AS tested, count(*) - count(v) AS failures FROM counted GROUP BY ALL
  UNION ALL
  SELECT table_name, "column", 'unique', count(v), count(*) FILTER (WHERE v IS NOT NULL AND n > 1) FROM counted GROUP BY ALL
  UNION ALL
  SELECT 'fct_orders', 'customer_id', 'relationship', count(customer_id),
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) FROM fct_orders
  UNION ALL
  SELECT 'fct_orders', 'order_date', 'relationship', count(order_date),
    count(*) FILTER (WHERE order_date IS NOT NULL AND order_date::DATE NOT IN (SELECT date_id FROM dim_dates WHERE date_id IS NOT NULL)) FROM fct_orders
  UNION ALL
  SELECT 'fct_returns', 'order_id', 'relationship', count(order_id),
    count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL)) FROM fct_returns
  UNION ALL
  SELECT 'fct_shipping_performance', 'order_id', 'relationship', count(order_id),
    count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL)) FROM fct_shipping_performance)
SELECT *, failures = 0 AS passed FROM tests
