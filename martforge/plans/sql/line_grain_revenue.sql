-- needs: order_lines_clean
WITH i AS (SELECT order_id, order_item_id, min(source_line) AS first_sl, arg_min_null(sales, source_line) AS item_sales
           FROM order_lines_clean GROUP BY order_id, order_item_id),
f AS (SELECT order_id, arg_min_null(sales, source_line) AS first_line_sales FROM order_lines_clean GROUP BY order_id)
SELECT f.order_id, count(i.order_item_id) AS distinct_lines, any_value(f.first_line_sales) AS first_line_sales,
  sum(CASE WHEN i.order_item_id IS NOT NULL THEN i.item_sales END) AS line_sales,
  sum(CASE WHEN i.order_item_id IS NOT NULL THEN i.item_sales END) - any_value(f.first_line_sales) AS dropped_sales
FROM f JOIN i ON f.order_id IS NOT DISTINCT FROM i.order_id GROUP BY f.order_id
