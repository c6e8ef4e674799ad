-- needs: order_lines_clean, run_rates
SELECT f.*, t.order_date,
  month(t.order_date)::BIGINT AS order_month,
  quarter(t.order_date)::BIGINT AS order_quarter,
  year(t.order_date)::BIGINT AS order_year,
  coalesce(dayofweek(t.order_date) IN (0, 6), false) AS is_weekend,
  f.sales * r.usd AS order_value_usd,
  f.sales * r.gbp AS order_value_gbp,
  f.sales * r.eur AS order_value_eur,
  '{as_of_iso}' AS processed_at
FROM (SELECT * FROM order_lines_clean
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_line) = 1) f
CROSS JOIN run_rates r
CROSS JOIN LATERAL (SELECT coalesce(
    CASE WHEN regexp_full_match(f.order_date_dateorders, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(f.order_date_dateorders, '%m/%d/%Y %H:%M') END,
    CASE WHEN regexp_full_match(f.order_date_dateorders, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f.order_date_dateorders, '%Y-%m-%d %H:%M:%S') END) AS order_date) t
