SELECT 'complaints' AS suite, expectation, "column", element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
  SELECT 'not_null' AS expectation, 'complaint_id' AS "column", count(*) AS element_count,
         count(*) FILTER (WHERE complaint_id IS NULL) AS unexpected_count FROM customer_complaints
  UNION ALL
  SELECT 'unique', 'complaint_id', (SELECT count(*) FROM customer_complaints),
         coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM customer_complaints WHERE complaint_id IS NOT NULL
                                      GROUP BY complaint_id HAVING count(*) > 1)), 0)
  UNION ALL
  SELECT 'not_null', 'complaint_type', count(*), count(*) FILTER (WHERE complaint_type IS NULL) FROM customer_complaints
  UNION ALL
  SELECT 'not_null', 'resolved', count(*), count(*) FILTER (WHERE resolved IS NULL) FROM customer_complaints)
