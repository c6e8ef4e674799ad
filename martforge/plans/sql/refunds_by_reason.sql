-- needs: order_lines_clean, run_rates, silver_orders, stg_orders, silver_returns, stg_order_returns, fct_returns
SELECT return_reason, count(*) AS returns, count(order_value_usd) AS matched,
  sum(refund_amount) AS refund_total, avg(refund_rate_pct) AS avg_refund_rate_pct
FROM fct_returns GROUP BY 1
