-- needs: order_lines_clean, run_rates, silver_orders
SELECT customer_id, source_line, changed_at, old_city, new_city, old_state, new_state,
  old_country, new_country, old_zipcode, new_zipcode FROM (
  SELECT order_customer_id AS customer_id, source_line, order_date AS changed_at,
    lag(customer_city) OVER w AS old_city, customer_city AS new_city,
    lag(customer_state) OVER w AS old_state, customer_state AS new_state,
    lag(customer_country) OVER w AS old_country, customer_country AS new_country,
    lag(customer_zipcode) OVER w AS old_zipcode, customer_zipcode AS new_zipcode,
    row_number() OVER w AS rn
  FROM silver_orders WHERE order_date IS NOT NULL
  WINDOW w AS (PARTITION BY order_customer_id ORDER BY order_date, source_line))
WHERE rn > 1 AND (old_city IS DISTINCT FROM new_city OR old_state IS DISTINCT FROM new_state
   OR old_country IS DISTINCT FROM new_country OR old_zipcode IS DISTINCT FROM new_zipcode)
