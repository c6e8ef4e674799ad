-- needs: stream_all_decoded
SELECT *, (sum(kept) OVER (PARTITION BY "partition" ORDER BY run))::BIGINT AS raw_rows
FROM (SELECT run, "partition", count(*) AS received, count(*) FILTER (WHERE failed) AS failed,
             count(*) FILTER (WHERE NOT failed AND place = 1) AS kept
      FROM (SELECT *, row_number() OVER (PARTITION BY "partition", batch, failed, order_id ORDER BY "offset") AS place
            FROM stream_all_decoded)
      GROUP BY run, "partition")
