SELECT return_id, source_line, old_reason, return_reason AS new_reason
FROM (SELECT *, lag(return_reason) OVER w AS old_reason, row_number() OVER w AS export FROM order_returns
      WINDOW w AS (PARTITION BY return_id ORDER BY source_line))
WHERE export > 1 AND return_reason IS DISTINCT FROM old_reason
