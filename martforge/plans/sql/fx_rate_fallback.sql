WITH days AS (SELECT unnest([DATE '{as_of_date}' - 1, DATE '{as_of_date}', DATE '{as_of_date}' + 1]) AS run_date),
ccy AS (SELECT * FROM (VALUES ('USD', 1.0), ('GBP', 0.79), ('EUR', 0.92)) t(currency, fallback_rate)),
doc AS (SELECT run_date, max_by(CASE WHEN json_valid(payload) THEN payload END, file_name) AS p
        FROM fx_rate_docs GROUP BY run_date)
SELECT d.run_date::DATE AS run_date, c.currency,
  coalesce(try_cast(json_extract(doc.p, '$.rates.' || c.currency) AS DOUBLE), c.fallback_rate) AS rate,
  try_cast(json_extract(doc.p, '$.rates.' || c.currency) AS DOUBLE) IS NULL AS fallback
FROM days d CROSS JOIN ccy c LEFT JOIN doc ON doc.run_date = d.run_date
