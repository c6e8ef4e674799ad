SELECT min(source_line) AS first_line, max(source_line) AS last_line, count(*) - 1 AS copies,
  order_id, order_item_id
FROM order_lines
GROUP BY type, days_for_shipping_real, days_for_shipment_scheduled, benefit_per_order, sales_per_customer, delivery_status, late_delivery_risk, category_id, category_name, customer_city, customer_country, customer_email, customer_fname, order_customer_id, customer_lname, customer_segment, customer_state, customer_street, customer_zipcode, department_id, department_name, latitude, longitude, market, order_city, order_country, order_date_dateorders, order_id, order_item_cardprod_id, order_item_discount, order_item_discount_rate, order_item_id, order_item_product_price, order_item_profit_ratio, order_item_quantity, sales, order_item_total, order_profit_per_order, order_region, order_state, order_status, product_card_id, product_description, product_image, product_name, product_price, product_status, shipping_date_dateorders, shipping_mode
HAVING count(*) > 1
