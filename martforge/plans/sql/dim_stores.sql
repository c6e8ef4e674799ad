-- needs: silver_stores, stg_store_regions
SELECT store_id, store_name, city, country, region, manager_name, open_date,
  ({as_of_year} - year(open_date))::BIGINT AS years_open
FROM stg_store_regions
