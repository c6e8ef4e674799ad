WITH cols AS (
  SELECT table_name, ordinal_position::BIGINT AS position, column_name AS source_name,
         replace(regexp_replace(column_name, '[(),;={}\t\n]', '', 'g'), ' ', '_') AS clean_name
  FROM information_schema.columns
  WHERE table_name IN ('order_lines', 'order_returns', 'customer_complaints', 'store_regions'))
SELECT table_name, position, source_name, clean_name, clean_name <> source_name AS changed,
  count(*) OVER (PARTITION BY table_name, lower(clean_name)) > 1 AS collides
FROM cols
