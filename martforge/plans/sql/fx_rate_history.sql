SELECT d.run_date,
  CASE WHEN regexp_full_match(json_extract_string(d.payload, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(json_extract_string(d.payload, '$.date'), '%Y-%m-%d')::DATE END AS payload_date,
  c.currency, try_cast(json_extract(d.payload, '$.rates.' || c.currency) AS DOUBLE) AS rate
FROM fx_rate_docs d
CROSS JOIN (SELECT unnest(['USD', 'GBP', 'EUR', 'CAD', 'AUD', 'NGN', 'JPY', 'ZAR']) AS currency) c
WHERE json_valid(d.payload) AND json_type(d.payload) = 'OBJECT'
  AND json_type(json_extract(d.payload, '$.rates')) = 'OBJECT'
  AND json_extract(d.payload, '$.rates.' || c.currency) IS NOT NULL
