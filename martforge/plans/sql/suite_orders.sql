SELECT 'orders' AS suite, expectation, "column", element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
  SELECT 'not_null' AS expectation, 'order_id' AS "column", count(*) AS element_count,
         count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count FROM order_lines
  UNION ALL
  SELECT 'not_null', 'order_status', count(*), count(*) FILTER (WHERE order_status IS NULL) FROM order_lines
  UNION ALL
  SELECT 'between', 'sales', count(*),
         count(*) FILTER (WHERE sales IS NOT NULL AND NOT isnan(sales) AND NOT (sales BETWEEN 0 AND 1000000))
  FROM order_lines)
