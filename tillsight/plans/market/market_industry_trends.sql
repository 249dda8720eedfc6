-- Least-squares trend through the quarterly means, as a share of the mean level.
WITH r AS (SELECT * FROM market_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
q AS (
  SELECT city, industry, year + (quarter - 1) / 4 AS t, count(*) AS n,
         avg(employment) FILTER (WHERE NOT isnan(employment)) AS employment, avg(asking_rent) FILTER (WHERE NOT isnan(asking_rent)) AS asking_rent, avg(occupancy_rate) FILTER (WHERE NOT isnan(occupancy_rate)) AS occupancy_rate
  FROM r GROUP BY ALL
)
SELECT city, industry, CAST(sum(n) AS BIGINT) AS records,
       CASE WHEN count(employment) >= 2 THEN round(regr_slope(employment, t) / nullif(avg(employment), 0), 6) END AS employment_trend,
       CASE WHEN count(asking_rent) >= 2 THEN round(regr_slope(asking_rent, t) / nullif(avg(asking_rent), 0), 6) END AS asking_rent_trend,
       CASE WHEN count(occupancy_rate) >= 2 THEN round(regr_slope(occupancy_rate, t) / nullif(avg(occupancy_rate), 0), 6) END AS occupancy_rate_trend
FROM q GROUP BY city, industry
