-- needs: silver_complaints
SELECT complaint_id, customer_id, complaint_date, complaint_type, resolved, processed_at
FROM silver_complaints
