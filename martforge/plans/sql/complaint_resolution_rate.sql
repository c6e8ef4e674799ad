-- needs: silver_complaints, stg_customer_complaints
SELECT complaint_type, date_trunc('month', complaint_date)::DATE AS month_start, count(*) AS complaints,
  count(*) FILTER (WHERE resolved) AS resolved,
  (count(*) FILTER (WHERE resolved))::DOUBLE / count(*) AS resolution_rate
FROM stg_customer_complaints GROUP BY 1, 2
