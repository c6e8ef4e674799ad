-- needs: stream_all_decoded
SELECT o.source_line, o.order_id, o.order_item_id, d.failures, d.last_error,
  coalesce(o.order_item_id IN (SELECT order_item_id FROM stream_all_decoded
                               WHERE NOT failed AND order_item_id IS NOT NULL), false) AS delivered
FROM order_lines o
JOIN (SELECT json_extract(j, '$.index')::BIGINT AS source_line, count(*) AS failures,
             arg_max(json_extract_string(j, '$.error'), (timestamp, "partition", "offset")) AS last_error
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM order_events_later WHERE topic = 'shop.orders.dlq')
      WHERE json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.index')) IN ('BIGINT', 'UBIGINT')
      GROUP BY 1) d ON d.source_line = o.source_line
