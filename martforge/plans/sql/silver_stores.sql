SELECT source_line, store_id, store_name, city, country, region, manager_name,
  CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(open_date, '%Y-%m-%d')::DATE END AS open_date,
  '{as_of_iso}' AS processed_at
FROM store_regions
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY source_line) = 1
