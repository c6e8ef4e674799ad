-- Order messages with the fields the stream reports use, and whether decoding failed.
SELECT "partition", "offset", batch, j IS NULL OR coalesce(json_type(j) <> 'OBJECT', true) AS failed,
  CASE WHEN json_type(j) = 'OBJECT' THEN try_cast(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
  CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.market') END AS market,
  CASE WHEN json_type(j) = 'OBJECT' THEN try_cast(json_extract_string(j, '$.sales') AS DOUBLE) END AS sales,
  CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.kafka_ingested_at') END AS kafka_ingested_at
FROM (SELECT "partition", "offset", floor("offset" / 100)::BIGINT AS batch,
             CASE WHEN json_valid(v) THEN v END AS j
      FROM (SELECT "partition", "offset",
                   regexp_replace(value, '":(\s*)NaN(\s*[,}])', '":\1null\2', 'g') AS v
            FROM order_events WHERE topic = 'shop.orders'))
