SELECT source_line, complaint_id, customer_id, complaint_date, complaint_type,
  coalesce(lower(trim(resolved)) IN ('true', 't', 'yes', 'y', '1'), false) AS resolved,
  '{as_of_iso}' AS processed_at
FROM customer_complaints
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY source_line) = 1
