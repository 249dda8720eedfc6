-- Records with missing indicators filled by the column mean over present values.
WITH r AS (SELECT DISTINCT * FROM market_records),
m AS (SELECT avg(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS leased_sqft, avg(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS available_sqft, avg(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS asking_rent, avg(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS occupancy_rate, avg(CASE WHEN NOT isnan(employment) THEN employment END) AS employment, avg(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS unemployment_rate, avg(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS job_growth_pct FROM r)
SELECT r.record_id, r.city, r.state, r.industry, r.year, r.quarter,
       coalesce(CASE WHEN NOT isnan(r.leased_sqft) THEN r.leased_sqft END, m.leased_sqft) AS leased_sqft,
       coalesce(CASE WHEN NOT isnan(r.available_sqft) THEN r.available_sqft END, m.available_sqft) AS available_sqft,
       coalesce(CASE WHEN NOT isnan(r.asking_rent) THEN r.asking_rent END, m.asking_rent) AS asking_rent,
       coalesce(CASE WHEN NOT isnan(r.occupancy_rate) THEN r.occupancy_rate END, m.occupancy_rate) AS occupancy_rate,
       coalesce(CASE WHEN NOT isnan(r.employment) THEN r.employment END, m.employment) AS employment,
       coalesce(CASE WHEN NOT isnan(r.unemployment_rate) THEN r.unemployment_rate END, m.unemployment_rate) AS unemployment_rate,
       coalesce(CASE WHEN NOT isnan(r.job_growth_pct) THEN r.job_growth_pct END, m.job_growth_pct) AS job_growth_pct
FROM r, m
