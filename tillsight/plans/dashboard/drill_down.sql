-- Revenue, profit and margin at every level of country, city, store.
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT s.country, s.city, l.store_id, l.total_sales, l.profit
      FROM l LEFT JOIN stores s ON s.store_id = l.store_id),
u AS (
  SELECT 0 AS level, NULL AS country, NULL AS city, CAST(NULL AS BIGINT) AS store_id,
         sum(total_sales) AS revenue, sum(profit) AS profit FROM x
  UNION ALL
  SELECT 1, country, NULL, NULL, sum(total_sales), sum(profit) FROM x GROUP BY country
  UNION ALL
  SELECT 2, country, city, NULL, sum(total_sales), sum(profit) FROM x GROUP BY country, city
  UNION ALL
  SELECT 3, country, city, store_id, sum(total_sales), sum(profit) FROM x GROUP BY country, city, store_id
)
SELECT CAST(level AS INTEGER) AS level, CAST(country AS VARCHAR) AS country, CAST(city AS VARCHAR) AS city,
       store_id, CAST(revenue AS DECIMAL(38, 4)) AS revenue, CAST(profit AS DECIMAL(38, 4)) AS profit,
       CAST(profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin
FROM u
