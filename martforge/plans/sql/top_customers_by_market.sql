-- needs: order_lines_clean, run_rates, silver_orders
SELECT market, rank, customer_id, revenue_usd, orders FROM (
  SELECT market, order_customer_id AS customer_id, sum(order_value_usd) AS revenue_usd, count(*) AS orders,
         row_number() OVER (PARTITION BY market ORDER BY sum(order_value_usd) DESC, order_customer_id ASC NULLS LAST)::BIGINT AS rank
  FROM silver_orders WHERE order_value_usd IS NOT NULL GROUP BY market, order_customer_id)
WHERE rank <= 10
