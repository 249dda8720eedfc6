-- Channel revenue per season against its previous season, and contribution to growth.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
g AS (SELECT season_year, purchase_type, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS sales FROM v GROUP BY ALL),
t AS (SELECT season_year, sum(total_sales) AS season_total FROM v GROUP BY ALL)
SELECT g.season_year, g.purchase_type, g.sales, p.sales AS prev_sales,
       CAST(g.sales - p.sales AS DOUBLE) / NULLIF(CAST(p.sales AS DOUBLE), 0) AS growth,
       CAST(g.sales - p.sales AS DOUBLE) / NULLIF(CAST(t.season_total AS DOUBLE), 0) AS contribution
FROM g
LEFT JOIN g AS p ON p.season_year = g.season_year - 1 AND p.purchase_type = g.purchase_type
LEFT JOIN t ON t.season_year = g.season_year - 1
