-- Countries by revenue within each season, dense ranks.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
g AS (SELECT season_year, country, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS sales FROM v GROUP BY ALL)
SELECT season_year, country, sales,
       CAST((SELECT count(DISTINCT o.sales) FROM g AS o
             WHERE o.season_year = g.season_year AND o.sales > g.sales) + 1 AS INTEGER) AS sales_rank
FROM g
