-- needs: silver_stores, stg_store_regions, dim_stores
SELECT region, year(open_date)::BIGINT AS open_year, count(*) AS stores, avg(years_open) AS avg_years_open
FROM dim_stores GROUP BY 1, 2
