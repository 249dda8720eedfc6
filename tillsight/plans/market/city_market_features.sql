-- Mean indicators per city.
WITH r AS (SELECT DISTINCT * FROM market_records)
SELECT city, count(*) AS records, avg(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS leased_sqft, avg(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS available_sqft, avg(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS asking_rent, avg(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS occupancy_rate, avg(CASE WHEN NOT isnan(employment) THEN employment END) AS employment, avg(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS unemployment_rate, avg(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS job_growth_pct FROM r GROUP BY city
