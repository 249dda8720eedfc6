-- Product revenue per season against the same product's previous season, with dense rank.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
g AS (SELECT season_year, product_category, product_name,
             CAST(sum(total_sales) AS DECIMAL(38, 4)) AS sales FROM v GROUP BY ALL)
SELECT g.season_year, g.product_category, g.product_name, g.sales, p.sales AS prev_sales,
       CAST(g.sales - p.sales AS DOUBLE) / NULLIF(CAST(p.sales AS DOUBLE), 0) AS growth,
       CAST(dense_rank() OVER (PARTITION BY g.season_year ORDER BY g.sales DESC) AS INTEGER) AS sales_rank
FROM g LEFT JOIN g AS p
  ON p.season_year = g.season_year - 1
 AND p.product_category = g.product_category AND p.product_name = g.product_name
