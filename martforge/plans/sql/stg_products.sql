-- needs: order_lines_clean, run_rates, silver_orders
SELECT DISTINCT product_card_id::VARCHAR AS product_id, product_name, category_name,
  department_name, product_price, product_status::VARCHAR AS product_status
FROM silver_orders
