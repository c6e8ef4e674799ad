-- needs: order_lines_clean, run_rates, silver_orders, silver_complaints
SELECT c.customer_id, c.complaints, c.unresolved, o.orders, o.revenue_usd
FROM (SELECT customer_id, count(*) AS complaints, count(*) FILTER (WHERE NOT resolved) AS unresolved
      FROM silver_complaints GROUP BY 1) c
JOIN (SELECT order_customer_id::VARCHAR AS customer_id, count(*) AS orders, sum(order_value_usd) AS revenue_usd
      FROM silver_orders GROUP BY 1) o ON c.customer_id = o.customer_id
