-- Missing indicators filled with the median of the city, or of all records.
WITH r AS (
  SELECT record_id, city, state, industry, year, quarter,
         CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END AS leased_sqft,
         CASE WHEN NOT isnan(available_sqft) THEN available_sqft END AS available_sqft,
         CASE WHEN NOT isnan(asking_rent) THEN asking_rent END AS asking_rent,
         CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END AS occupancy_rate,
         CASE WHEN NOT isnan(employment) THEN employment END AS employment,
         CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END AS unemployment_rate,
         CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END AS job_growth_pct
  FROM market_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT record_id, city, state, industry, year, quarter,
       coalesce(leased_sqft, median(leased_sqft) OVER (PARTITION BY city), median(leased_sqft) OVER ()) AS leased_sqft,
       coalesce(available_sqft, median(available_sqft) OVER (PARTITION BY city), median(available_sqft) OVER ()) AS available_sqft,
       coalesce(asking_rent, median(asking_rent) OVER (PARTITION BY city), median(asking_rent) OVER ()) AS asking_rent,
       coalesce(occupancy_rate, median(occupancy_rate) OVER (PARTITION BY city), median(occupancy_rate) OVER ()) AS occupancy_rate,
       coalesce(employment, median(employment) OVER (PARTITION BY city), median(employment) OVER ()) AS employment,
       coalesce(unemployment_rate, median(unemployment_rate) OVER (PARTITION BY city), median(unemployment_rate) OVER ()) AS unemployment_rate,
       coalesce(job_growth_pct, median(job_growth_pct) OVER (PARTITION BY city), median(job_growth_pct) OVER ()) AS job_growth_pct
FROM r
