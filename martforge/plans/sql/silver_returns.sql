SELECT source_line, return_id, order_id, return_date, return_reason,
  refund_amount::DOUBLE AS refund_amount,
  abs(floor(date_diff('microsecond', TIMESTAMP '{as_of}', return_date::TIMESTAMP) / 86400000000.0))::BIGINT AS days_to_return,
  '{as_of_iso}' AS processed_at
FROM order_returns
QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY source_line) = 1
