-- needs: stream_decoded, stream_kept
SELECT d."partition", d.batch, count(*) AS received, count(*) FILTER (WHERE failed) AS failed,
  count(*) FILTER (WHERE NOT failed) AS decoded, any_value(coalesce(k.kept, 0))::BIGINT AS kept
FROM stream_decoded d
LEFT JOIN (SELECT "partition", batch, count(*) AS kept FROM stream_kept GROUP BY 1, 2) k
  ON d."partition" = k."partition" AND d.batch = k.batch
GROUP BY 1, 2
