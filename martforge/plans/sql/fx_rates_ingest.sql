SELECT run_date, json_extract_string(payload, '$.base') AS base, json_extract_string(payload, '$.date') AS "date",
  map_from_entries(list_filter(map_entries(json_transform(json_extract(payload, '$.rates'), '"MAP(VARCHAR, DOUBLE)"')),
                               lambda e: e.key IN ('USD', 'GBP', 'EUR', 'CAD', 'AUD', 'NGN', 'JPY', 'ZAR'))) AS rates
FROM (SELECT run_date, CASE WHEN json_valid(payload) THEN payload END AS payload FROM fx_rate_docs)
WHERE coalesce(json_type(payload) = 'OBJECT', false)
  AND coalesce(json_type(json_extract(payload, '$.rates')) = 'OBJECT', false)
