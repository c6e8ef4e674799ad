-- needs: order_lines_clean, run_rates, silver_orders, silver_returns
WITH r AS (SELECT date_trunc('week', return_date)::DATE AS week_start, count(*) AS returns
           FROM silver_returns WHERE return_date IS NOT NULL GROUP BY 1),
o AS (SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS orders
      FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT coalesce(r.week_start, o.week_start) AS week_start, coalesce(returns, 0)::BIGINT AS returns,
  coalesce(orders, 0)::BIGINT AS orders,
  CASE WHEN coalesce(orders, 0) <> 0 THEN coalesce(returns, 0)::DOUBLE / orders END AS return_rate
FROM r FULL JOIN o ON r.week_start = o.week_start
