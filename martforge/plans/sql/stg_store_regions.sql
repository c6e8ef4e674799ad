-- needs: silver_stores
SELECT store_id, store_name, city, country, upper(trim(region)) AS region, manager_name,
  open_date, processed_at
FROM silver_stores
