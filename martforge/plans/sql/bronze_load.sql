WITH names AS (
  SELECT table_name,
         list(replace(regexp_replace(column_name, '[(),;={}\t\n]', '', 'g'), ' ', '_') ORDER BY ordinal_position) AS columns
  FROM information_schema.columns
  WHERE table_name IN ('order_lines', 'order_returns', 'customer_complaints', 'store_regions')
  GROUP BY table_name)
SELECT 'orders' AS entity, (SELECT count(*) FROM order_lines) AS "rows", columns FROM names WHERE table_name = 'order_lines'
UNION ALL SELECT 'returns', (SELECT count(*) FROM order_returns), columns FROM names WHERE table_name = 'order_returns'
UNION ALL SELECT 'complaints', (SELECT count(*) FROM customer_complaints), columns FROM names WHERE table_name = 'customer_complaints'
UNION ALL SELECT 'stores', (SELECT count(*) FROM store_regions), columns FROM names WHERE table_name = 'store_regions'
