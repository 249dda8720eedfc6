-- Per state and indicator: records, mean, overall mean and difference.
WITH r AS (SELECT DISTINCT * FROM market_records),
long AS (
  SELECT state, 'leased_sqft' AS feature, CASE WHEN NOT isnan(leased_sqft) THEN leased_sqft END AS x FROM r
  UNION ALL
  SELECT state, 'available_sqft' AS feature, CASE WHEN NOT isnan(available_sqft) THEN available_sqft END AS x FROM r
  UNION ALL
  SELECT state, 'asking_rent' AS feature, CASE WHEN NOT isnan(asking_rent) THEN asking_rent END AS x FROM r
  UNION ALL
  SELECT state, 'occupancy_rate' AS feature, CASE WHEN NOT isnan(occupancy_rate) THEN occupancy_rate END AS x FROM r
  UNION ALL
  SELECT state, 'employment' AS feature, CASE WHEN NOT isnan(employment) THEN employment END AS x FROM r
  UNION ALL
  SELECT state, 'unemployment_rate' AS feature, CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END AS x FROM r
  UNION ALL
  SELECT state, 'job_growth_pct' AS feature, CASE WHEN NOT isnan(job_growth_pct) THEN job_growth_pct END AS x FROM r
),
g AS (SELECT state, feature, count(*) AS records, avg(x) AS mean FROM long GROUP BY ALL),
o AS (SELECT feature, avg(x) AS overall_mean FROM long GROUP BY ALL)
SELECT g.state, g.feature, g.records, g.mean, o.overall_mean, g.mean - o.overall_mean AS diff
FROM g JOIN o USING (feature)
