-- needs: silver_returns
SELECT return_id, order_id, return_date, return_reason, refund_amount, days_to_return, processed_at
FROM silver_returns
