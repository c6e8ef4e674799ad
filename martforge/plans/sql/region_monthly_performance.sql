-- needs: order_lines_clean, run_rates, silver_orders
WITH m AS (
  SELECT order_region, date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders,
         coalesce(sum(order_value_usd), 0.0) AS revenue_usd
  FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT m.*, p.revenue_usd AS prev_revenue_usd,
         CASE WHEN p.revenue_usd <> 0 THEN (m.revenue_usd - p.revenue_usd) / p.revenue_usd * 100 END AS change_pct
  FROM m LEFT JOIN m p ON m.order_region IS NOT DISTINCT FROM p.order_region
                      AND p.month_start = (m.month_start - INTERVAL 1 MONTH)::DATE)
SELECT order_region, month_start, orders, revenue_usd, prev_revenue_usd, change_pct,
  CASE WHEN change_pct IS NOT NULL THEN rank() OVER (PARTITION BY month_start, change_pct IS NULL ORDER BY change_pct) END::BIGINT AS change_rank
FROM c
