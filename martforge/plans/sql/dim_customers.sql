-- needs: order_lines_clean, run_rates, silver_orders, stg_orders, stg_customers
SELECT c.*, coalesce(s.total_orders, 0)::BIGINT AS total_orders, s.lifetime_value_usd,
  s.avg_order_value_usd, s.first_order_date, s.last_order_date
FROM stg_customers c
LEFT JOIN (SELECT customer_id, count(order_id) AS total_orders,
                  sum(order_value_usd) AS lifetime_value_usd, avg(order_value_usd) AS avg_order_value_usd,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM stg_orders GROUP BY customer_id) s USING (customer_id)
