-- needs: order_lines_clean, run_rates, silver_orders, stg_customers
SELECT customer_id, count(*) AS versions,
  list_sort(list_filter([
    CASE WHEN count(DISTINCT customer_segment) + max(CASE WHEN customer_segment IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_segment' END,
    CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
    CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country' END,
    CASE WHEN count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) > 1 THEN 'email' END,
    CASE WHEN count(DISTINCT first_name) + max(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'first_name' END,
    CASE WHEN count(DISTINCT last_name) + max(CASE WHEN last_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'last_name' END,
    CASE WHEN count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) > 1 THEN 'state' END,
    CASE WHEN count(DISTINCT zipcode) + max(CASE WHEN zipcode IS NULL THEN 1 ELSE 0 END) > 1 THEN 'zipcode' END
  ], lambda x: x IS NOT NULL)) AS changed
FROM stg_customers GROUP BY customer_id HAVING count(*) > 1
