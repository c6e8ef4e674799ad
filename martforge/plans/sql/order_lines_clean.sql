-- Order lines with NaN turned into NULL.
SELECT * REPLACE (
  CASE WHEN isnan(benefit_per_order) THEN NULL ELSE benefit_per_order END AS benefit_per_order,
  CASE WHEN isnan(sales_per_customer) THEN NULL ELSE sales_per_customer END AS sales_per_customer,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN isnan(order_item_discount) THEN NULL ELSE order_item_discount END AS order_item_discount,
  CASE WHEN isnan(order_item_discount_rate) THEN NULL ELSE order_item_discount_rate END AS order_item_discount_rate,
  CASE WHEN isnan(order_item_product_price) THEN NULL ELSE order_item_product_price END AS order_item_product_price,
  CASE WHEN isnan(order_item_profit_ratio) THEN NULL ELSE order_item_profit_ratio END AS order_item_profit_ratio,
  CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
  CASE WHEN isnan(order_item_total) THEN NULL ELSE order_item_total END AS order_item_total,
  CASE WHEN isnan(order_profit_per_order) THEN NULL ELSE order_profit_per_order END AS order_profit_per_order,
  CASE WHEN isnan(product_price) THEN NULL ELSE product_price END AS product_price)
FROM order_lines
