-- needs: order_lines_clean, run_rates, silver_orders
SELECT DISTINCT order_customer_id::VARCHAR AS customer_id, customer_fname AS first_name,
  customer_lname AS last_name, customer_email AS email, customer_segment,
  customer_city AS city, customer_state AS state, customer_country AS country,
  customer_zipcode AS zipcode
FROM silver_orders
