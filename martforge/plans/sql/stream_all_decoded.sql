-- Order messages of both broker dumps, each offset once, and whether decoding failed.
SELECT run, "partition", "offset", floor("offset" / 100)::BIGINT AS batch,
  coalesce(json_type(j) <> 'OBJECT', true) AS failed,
  CASE WHEN json_type(j) = 'OBJECT' THEN try_cast(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
  CASE WHEN json_type(j) = 'OBJECT' THEN try_cast(json_extract_string(j, '$.order_item_id') AS BIGINT) END AS order_item_id
FROM (SELECT run, "partition", "offset", CASE WHEN json_valid(v) THEN v END AS j
      FROM (SELECT run, "partition", "offset", regexp_replace(value, '":(\s*)NaN(\s*[,}])', '":\1null\2', 'g') AS v
            FROM (SELECT 1 AS run, * FROM order_events WHERE topic = 'shop.orders'
                  UNION ALL
                  SELECT 2, l.* FROM order_events_later l
                  LEFT JOIN (SELECT "partition" AS p, max("offset") AS o FROM order_events
                             WHERE topic = 'shop.orders' GROUP BY 1) h ON h.p = l."partition"
                  WHERE l.topic = 'shop.orders' AND (h.o IS NULL OR l."offset" > h.o))))
