-- needs: order_lines_clean, run_rates, silver_orders, stg_orders, silver_returns
SELECT r.return_id, r.order_id,
  CASE WHEN r.order_id IS NULL THEN 'null_id'
       WHEN EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = trim(r.order_id)) THEN 'padded'
       ELSE 'unknown' END AS cause
FROM silver_returns r
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = r.order_id)
