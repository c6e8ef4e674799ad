-- needs: stream_decoded, stream_kept
SELECT date_trunc('minute', kafka_ingested_at::TIMESTAMP) AS window_start, count(*) AS messages, sum(sales) AS sales
FROM stream_kept GROUP BY 1
