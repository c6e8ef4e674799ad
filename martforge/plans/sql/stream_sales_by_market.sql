-- needs: stream_decoded, stream_kept
SELECT market, count(*) AS messages, count(DISTINCT order_id) AS orders, sum(sales) AS sales
FROM stream_kept GROUP BY 1
