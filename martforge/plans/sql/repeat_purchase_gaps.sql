-- needs: order_lines_clean, run_rates, silver_orders
WITH o AS (
  SELECT order_customer_id, order_date,
         lag(order_date) OVER (PARTITION BY order_customer_id ORDER BY order_date, source_line) AS prev
  FROM silver_orders WHERE order_date IS NOT NULL)
SELECT order_customer_id AS customer_id, count(*) AS orders, min(order_date) AS first_order,
  max(order_date) AS last_order,
  avg(date_diff('second', prev, order_date) / 86400.0) AS mean_gap_days,
  max(date_diff('second', prev, order_date) / 86400.0) AS max_gap_days
FROM o GROUP BY 1
