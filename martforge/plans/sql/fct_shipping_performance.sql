-- needs: order_lines_clean, run_rates, silver_orders, stg_shipping
SELECT *, coalesce(delivery_status = 'Shipping on time', false) AS is_on_time FROM stg_shipping
