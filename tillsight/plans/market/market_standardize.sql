-- City indicators as z-scores over cities; constant columns give 0.
WITH r AS (SELECT DISTINCT * FROM market_records),
c AS (SELECT city, count(*) AS records, avg(CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END) AS leased_sqft, avg(CASE WHEN NOT isnan(available_sqft) THEN available_sqft END) AS available_sqft, avg(CASE WHEN NOT isnan(asking_rent) THEN asking_rent END) AS asking_rent, avg(CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END) AS occupancy_rate, avg(CASE WHEN NOT isnan(employment) THEN employment END) AS employment, avg(CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END) AS unemployment_rate, avg(CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END) AS job_growth_pct FROM r GROUP BY city),
cm AS (SELECT avg(leased_sqft) AS leased_sqft, avg(available_sqft) AS available_sqft, avg(asking_rent) AS asking_rent, avg(occupancy_rate) AS occupancy_rate, avg(employment) AS employment, avg(unemployment_rate) AS unemployment_rate, avg(job_growth_pct) AS job_growth_pct FROM c),
ct AS (SELECT c.city, coalesce(c.leased_sqft, cm.leased_sqft) AS leased_sqft, coalesce(c.available_sqft, cm.available_sqft) AS available_sqft, coalesce(c.asking_rent, cm.asking_rent) AS asking_rent, coalesce(c.occupancy_rate, cm.occupancy_rate) AS occupancy_rate, coalesce(c.employment, cm.employment) AS employment, coalesce(c.unemployment_rate, cm.unemployment_rate) AS unemployment_rate, coalesce(c.job_growth_pct, cm.job_growth_pct) AS job_growth_pct FROM c, cm),
s AS (SELECT avg(leased_sqft) AS leased_sqft_mu, stddev_samp(leased_sqft) AS leased_sqft_sd, avg(available_sqft) AS available_sqft_mu, stddev_samp(available_sqft) AS available_sqft_sd, avg(asking_rent) AS asking_rent_mu, stddev_samp(asking_rent) AS asking_rent_sd, avg(occupancy_rate) AS occupancy_rate_mu, stddev_samp(occupancy_rate) AS occupancy_rate_sd, avg(employment) AS employment_mu, stddev_samp(employment) AS employment_sd, avg(unemployment_rate) AS unemployment_rate_mu, stddev_samp(unemployment_rate) AS unemployment_rate_sd, avg(job_growth_pct) AS job_growth_pct_mu, stddev_samp(job_growth_pct) AS job_growth_pct_sd FROM ct)
SELECT ct.city,
       CASE WHEN ct.leased_sqft IS NULL THEN NULL WHEN s.leased_sqft_sd IS NULL OR s.leased_sqft_sd = 0 OR isnan(s.leased_sqft_sd) THEN 0.0 ELSE (ct.leased_sqft - s.leased_sqft_mu) / s.leased_sqft_sd END AS leased_sqft,
       CASE WHEN ct.available_sqft IS NULL THEN NULL WHEN s.available_sqft_sd IS NULL OR s.available_sqft_sd = 0 OR isnan(s.available_sqft_sd) THEN 0.0 ELSE (ct.available_sqft - s.available_sqft_mu) / s.available_sqft_sd END AS available_sqft,
       CASE WHEN ct.asking_rent IS NULL THEN NULL WHEN s.asking_rent_sd IS NULL OR s.asking_rent_sd = 0 OR isnan(s.asking_rent_sd) THEN 0.0 ELSE (ct.asking_rent - s.asking_rent_mu) / s.asking_rent_sd END AS asking_rent,
       CASE WHEN ct.occupancy_rate IS NULL THEN NULL WHEN s.occupancy_rate_sd IS NULL OR s.occupancy_rate_sd = 0 OR isnan(s.occupancy_rate_sd) THEN 0.0 ELSE (ct.occupancy_rate - s.occupancy_rate_mu) / s.occupancy_rate_sd END AS occupancy_rate,
       CASE WHEN ct.employment IS NULL THEN NULL WHEN s.employment_sd IS NULL OR s.employment_sd = 0 OR isnan(s.employment_sd) THEN 0.0 ELSE (ct.employment - s.employment_mu) / s.employment_sd END AS employment,
       CASE WHEN ct.unemployment_rate IS NULL THEN NULL WHEN s.unemployment_rate_sd IS NULL OR s.unemployment_rate_sd = 0 OR isnan(s.unemployment_rate_sd) THEN 0.0 ELSE (ct.unemployment_rate - s.unemployment_rate_mu) / s.unemployment_rate_sd END AS unemployment_rate,
       CASE WHEN ct.job_growth_pct IS NULL THEN NULL WHEN s.job_growth_pct_sd IS NULL OR s.job_growth_pct_sd = 0 OR isnan(s.job_growth_pct_sd) THEN 0.0 ELSE (ct.job_growth_pct - s.job_growth_pct_mu) / s.job_growth_pct_sd END AS job_growth_pct
FROM ct, s
