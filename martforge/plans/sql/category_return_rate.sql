-- needs: order_lines_clean, run_rates, silver_orders, silver_returns
SELECT category_name, count(*) AS orders, count(r.returns) AS returned_orders,
  count(r.returns)::DOUBLE / count(*) AS return_rate, sum(r.refunds) AS refund_total
FROM silver_orders o
LEFT JOIN (SELECT order_id, count(*) AS returns, sum(refund_amount) AS refunds FROM silver_returns
           WHERE order_id IS NOT NULL GROUP BY order_id) r ON o.order_id::VARCHAR = r.order_id
GROUP BY category_name
