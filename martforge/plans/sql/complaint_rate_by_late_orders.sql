-- needs: order_lines_clean, run_rates, silver_orders, silver_complaints
WITH c AS (SELECT order_customer_id::VARCHAR AS customer_id,
                  count(*) FILTER (WHERE late_delivery_risk = 1) AS late_orders
           FROM silver_orders WHERE order_customer_id IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT customer_id FROM silver_complaints WHERE customer_id IS NOT NULL)
SELECT late_orders, count(*) AS customers, count(k.customer_id) AS complaining_customers,
  count(k.customer_id)::DOUBLE / count(*) AS complaint_rate
FROM c LEFT JOIN k ON c.customer_id = k.customer_id GROUP BY 1
