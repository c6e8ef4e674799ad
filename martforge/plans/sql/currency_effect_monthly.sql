-- needs: order_lines_clean, run_rates, silver_orders
WITH rates AS (
  SELECT c.currency, d.run_date, d.file_name,
    try_cast(json_extract(d.payload, '$.rates.' || c.currency) AS DOUBLE) AS rate
  FROM (SELECT * FROM fx_rate_docs WHERE json_valid(payload)) d
  CROSS JOIN (SELECT unnest(['USD', 'GBP', 'EUR', 'CAD', 'AUD', 'NGN', 'JPY', 'ZAR']) AS currency) c),
best AS (SELECT currency, run_date, arg_max(rate, file_name) AS rate FROM rates WHERE rate IS NOT NULL GROUP BY ALL),
sold AS (SELECT c.currency, o.order_date::DATE AS day, o.order_date, o.sales FROM silver_orders o
         CROSS JOIN (SELECT unnest(['USD', 'GBP', 'EUR', 'CAD', 'AUD', 'NGN', 'JPY', 'ZAR']) AS currency) c
         WHERE o.order_date IS NOT NULL AND o.sales IS NOT NULL),
matched AS (SELECT s.*, b.rate FROM sold s ASOF LEFT JOIN best b ON s.currency = b.currency AND s.day >= b.run_date),
latest AS (SELECT currency, arg_max(rate, run_date) AS rate FROM best WHERE run_date <= DATE '{as_of_date}' GROUP BY currency)
SELECT date_trunc('month', m.day)::DATE AS month_start, m.currency, count(m.rate) AS orders,
  count(*) - count(m.rate) AS unrated, sum(m.sales * m.rate) AS at_day_rates,
  sum(m.sales * l.rate) FILTER (WHERE m.rate IS NOT NULL) AS at_run_rate
FROM matched m LEFT JOIN latest l ON l.currency = m.currency GROUP BY ALL
