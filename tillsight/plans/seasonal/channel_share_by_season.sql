-- Channel revenue within each season and its share of the season.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
g AS (SELECT season_year, purchase_type, sum(total_sales) AS sales FROM v GROUP BY ALL),
t AS (SELECT season_year, sum(total_sales) AS season_sales FROM v GROUP BY ALL)
SELECT g.season_year,
       CAST(g.season_year AS VARCHAR) || '-' || CAST(g.season_year + 1 AS VARCHAR) AS season_label,
       g.purchase_type,
       CAST(round(g.sales * 0.000001, 2) AS DOUBLE) AS sales,
       CAST(round(t.season_sales * 0.000001, 2) AS DOUBLE) AS total_sales,
       CAST(round(g.sales / NULLIF(t.season_sales, 0), 3) AS DOUBLE) AS sales_ratio
FROM g JOIN t USING (season_year)
