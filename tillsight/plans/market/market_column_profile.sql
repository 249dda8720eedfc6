-- Count, missing, min, max, mean and sample standard deviation of each indicator.
WITH r AS (SELECT DISTINCT * FROM market_records)
SELECT 'leased_sqft' AS feature, count(*) AS records, count(*) - count(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS missing,
       min(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS min, max(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS max,
       avg(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS mean, stddev_samp(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS stddev FROM r
UNION ALL
SELECT 'available_sqft' AS feature, count(*) AS records, count(*) - count(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS missing,
       min(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS min, max(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS max,
       avg(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS mean, stddev_samp(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS stddev FROM r
UNION ALL
SELECT 'asking_rent' AS feature, count(*) AS records, count(*) - count(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS missing,
       min(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS min, max(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS max,
       avg(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS mean, stddev_samp(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS stddev FROM r
UNION ALL
SELECT 'occupancy_rate' AS feature, count(*) AS records, count(*) - count(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS missing,
       min(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS min, max(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS max,
       avg(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS mean, stddev_samp(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS stddev FROM r
UNION ALL
SELECT 'employment' AS feature, count(*) AS records, count(*) - count(CASE WHEN NOT isnan(employment) THEN employment END) AS missing,
       min(CASE WHEN NOT isnan(employment) THEN employment END) AS min, max(CASE WHEN NOT isnan(employment) THEN employment END) AS max,
       avg(CASE WHEN NOT isnan(employment) THEN employment END) AS mean, stddev_samp(CASE WHEN NOT isnan(employment) THEN employment END) AS stddev FROM r
UNION ALL
SELECT 'unemployment_rate' AS feature, count(*) AS records, count(*) - count(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS missing,
       min(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS min, max(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS max,
       avg(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS mean, stddev_samp(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS stddev FROM r
UNION ALL
SELECT 'job_growth_pct' AS feature, count(*) AS records, count(*) - count(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS missing,
       min(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS min, max(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS max,
       avg(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS mean, stddev_samp(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS stddev FROM r
