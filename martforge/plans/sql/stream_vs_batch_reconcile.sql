-- needs: stream_decoded, stream_kept, order_lines_clean, run_rates, silver_orders
WITH s AS (SELECT order_id, count(*) AS stream_rows FROM stream_kept GROUP BY 1),
b AS (SELECT DISTINCT order_id, true AS present FROM silver_orders)
SELECT CASE WHEN s.stream_rows IS NOT NULL THEN s.order_id ELSE b.order_id END AS order_id,
  coalesce(s.stream_rows, 0)::BIGINT AS stream_rows,
  coalesce(b.present, false) AS in_batch,
  CASE WHEN s.stream_rows > 0 AND b.present THEN 'both'
       WHEN s.stream_rows > 0 THEN 'stream_only' ELSE 'batch_only' END AS side
FROM s FULL JOIN b ON s.order_id IS NOT DISTINCT FROM b.order_id
