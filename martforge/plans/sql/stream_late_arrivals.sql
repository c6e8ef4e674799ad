WITH m AS (
  SELECT "partition", "offset", "timestamp",
         min("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS earliest_after
  FROM order_events WHERE topic = 'shop.orders')
SELECT "partition", count(*) AS messages,
  count(*) FILTER (WHERE "timestamp" > earliest_after) AS late_messages,
  max(CASE WHEN "timestamp" > earliest_after THEN date_diff('microsecond', earliest_after, "timestamp") / 1e6 END) AS max_delay_seconds
FROM m GROUP BY 1
