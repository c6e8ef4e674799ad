SELECT 'returns' AS entity, count(*) AS "rows" FROM order_returns
UNION ALL SELECT 'complaints', count(*) FROM customer_complaints
UNION ALL SELECT 'stores', count(*) FROM store_regions
