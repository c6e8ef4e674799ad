-- The run day's USD, GBP and EUR rates, falling back to constants.
SELECT
  coalesce(try_cast(json_extract(p, '$.rates.USD') AS DOUBLE), 1.0) AS usd,
  coalesce(try_cast(json_extract(p, '$.rates.GBP') AS DOUBLE), 0.79) AS gbp,
  coalesce(try_cast(json_extract(p, '$.rates.EUR') AS DOUBLE), 0.92) AS eur
FROM (SELECT max_by(CASE WHEN json_valid(payload) THEN payload END, file_name) AS p
      FROM fx_rate_docs WHERE run_date = DATE '{as_of_date}')
