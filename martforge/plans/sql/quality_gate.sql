-- needs: suite_orders, suite_returns, suite_complaints, suite_stores
SELECT * FROM suite_orders UNION ALL SELECT * FROM suite_returns
UNION ALL SELECT * FROM suite_complaints UNION ALL SELECT * FROM suite_stores
