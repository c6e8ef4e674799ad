WITH checked AS (
  SELECT 'orders' AS entity, source_line, NULL AS id, NULL AS id_column,
    [CASE WHEN order_id IS NULL THEN 'order_id not_null' END,
     CASE WHEN order_status IS NULL THEN 'order_status not_null' END,
     CASE WHEN NOT isnan(sales) AND (sales < 0 OR sales > 1000000) THEN 'sales between' END] AS f
  FROM order_lines
  UNION ALL
  SELECT 'returns', source_line, return_id, 'return_id',
    [CASE WHEN return_id IS NULL THEN 'return_id not_null' END,
     CASE WHEN refund_amount < 0 OR refund_amount > 500 THEN 'refund_amount between' END,
     CASE WHEN return_reason IS NULL THEN 'return_reason not_null' END]
  FROM order_returns
  UNION ALL
  SELECT 'complaints', source_line, complaint_id, 'complaint_id',
    [CASE WHEN complaint_id IS NULL THEN 'complaint_id not_null' END,
     CASE WHEN complaint_type IS NULL THEN 'complaint_type not_null' END,
     CASE WHEN resolved IS NULL THEN 'resolved not_null' END]
  FROM customer_complaints
  UNION ALL
  SELECT 'stores', source_line, store_id, 'store_id',
    [CASE WHEN store_id IS NULL THEN 'store_id not_null' END,
     CASE WHEN country IS NULL THEN 'country not_null' END,
     CASE WHEN region IS NULL THEN 'region not_null' END]
  FROM store_regions),
marked AS (SELECT entity, source_line, id, id_column, list_filter(f, lambda x: x IS NOT NULL) AS f FROM checked),
judged AS (SELECT *, min(CASE WHEN len(f) = 0 THEN source_line END) OVER (PARTITION BY entity, id) AS first_good FROM marked)
SELECT entity, source_line,
  list_sort(CASE WHEN id IS NOT NULL AND first_good < source_line THEN list_append(f, id_column || ' unique') ELSE f END) AS failed
FROM judged WHERE len(f) > 0 OR (id IS NOT NULL AND first_good < source_line)
