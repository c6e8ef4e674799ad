SELECT 'orders' AS entity, 'order_id' AS key_column, count(*) AS rows_before,
  count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS rows_after,
  count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS removed
FROM order_lines
UNION ALL
SELECT 'returns', 'return_id', count(*), count(DISTINCT return_id) + max(CASE WHEN return_id IS NULL THEN 1 ELSE 0 END),
  count(*) - count(DISTINCT return_id) - max(CASE WHEN return_id IS NULL THEN 1 ELSE 0 END)
FROM order_returns
UNION ALL
SELECT 'complaints', 'complaint_id', count(*), count(DISTINCT complaint_id) + max(CASE WHEN complaint_id IS NULL THEN 1 ELSE 0 END),
  count(*) - count(DISTINCT complaint_id) - max(CASE WHEN complaint_id IS NULL THEN 1 ELSE 0 END)
FROM customer_complaints
UNION ALL
SELECT 'stores', 'store_id', count(*), count(DISTINCT store_id) + max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END),
  count(*) - count(DISTINCT store_id) - max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END)
FROM store_regions
