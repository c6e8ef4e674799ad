WITH held AS (SELECT DISTINCT order_id, product_card_id AS p FROM order_lines
              WHERE order_id IS NOT NULL AND product_card_id IS NOT NULL),
sold AS (SELECT p, count(*) AS n FROM held GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(sa.n) AS orders_a,
  any_value(sb.n) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.p < b.p
JOIN sold sa ON sa.p = a.p JOIN sold sb ON sb.p = b.p
GROUP BY a.p, b.p
