SELECT 'stores' AS suite, expectation, "column", element_count, unexpected_count, unexpected_count = 0 AS success
FROM (
  SELECT 'not_null' AS expectation, 'store_id' AS "column", count(*) AS element_count,
         count(*) FILTER (WHERE store_id IS NULL) AS unexpected_count FROM store_regions
  UNION ALL
  SELECT 'unique', 'store_id', (SELECT count(*) FROM store_regions),
         coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM store_regions WHERE store_id IS NOT NULL
                                      GROUP BY store_id HAVING count(*) > 1)), 0)
  UNION ALL
  SELECT 'not_null', 'country', count(*), count(*) FILTER (WHERE country IS NULL) FROM store_regions
  UNION ALL
  SELECT 'not_null', 'region', count(*), count(*) FILTER (WHERE region IS NULL) FROM store_regions)
