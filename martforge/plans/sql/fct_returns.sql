-- needs: order_lines_clean, run_rates, silver_orders, stg_orders, silver_returns, stg_order_returns
SELECT r.return_id, r.order_id, r.return_date, r.return_reason, r.refund_amount, r.days_to_return,
  o.customer_id, o.order_value_usd, o.order_country, o.order_region,
  round(CASE WHEN o.order_value_usd <> 0 THEN r.refund_amount / o.order_value_usd END * 100, 2) AS refund_rate_pct
FROM stg_order_returns r LEFT JOIN stg_orders o ON r.order_id = o.order_id
