SELECT 'returns' AS suite, expectation, "column", element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
  SELECT 'not_null' AS expectation, 'return_id' AS "column", count(*) AS element_count,
         count(*) FILTER (WHERE return_id IS NULL) AS unexpected_count FROM order_returns
  UNION ALL
  SELECT 'unique', 'return_id', (SELECT count(*) FROM order_returns),
         coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM order_returns WHERE return_id IS NOT NULL
                                      GROUP BY return_id HAVING count(*) > 1)), 0)
  UNION ALL
  SELECT 'between', 'refund_amount', count(*),
         count(*) FILTER (WHERE refund_amount IS NOT NULL AND NOT (refund_amount BETWEEN 0 AND 500)) FROM order_returns
  UNION ALL
  SELECT 'not_null', 'return_reason', count(*), count(*) FILTER (WHERE return_reason IS NULL) FROM order_returns)
