-- needs: order_lines_clean, run_rates, silver_orders
WITH c AS (
  SELECT order_customer_id AS customer_id,
         floor(date_diff('second', max(order_date), TIMESTAMP '{as_of}') / 86400.0)::BIGINT AS recency_days,
         count(*) AS frequency, coalesce(sum(order_value_usd), 0.0) AS monetary
  FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  least(1 + floor(5 * (SELECT count(*) FROM c x WHERE x.recency_days > c.recency_days) / n), 5)::BIGINT AS r_score,
  least(1 + floor(5 * (SELECT count(*) FROM c x WHERE x.frequency < c.frequency) / n), 5)::BIGINT AS f_score,
  least(1 + floor(5 * (SELECT count(*) FROM c x WHERE x.monetary < c.monetary) / n), 5)::BIGINT AS m_score
FROM c, n
