-- Countries with sales in the latest season against their previous season.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
g AS (SELECT season_year, country, sum(total_sales) AS sales FROM v GROUP BY ALL)
SELECT cur.season_year,
       CAST(cur.season_year AS VARCHAR) || '-' || CAST(cur.season_year + 1 AS VARCHAR) AS season_label,
       cur.country,
       CAST(round(cur.sales * 0.000001, 2) AS DOUBLE) AS sales,
       CAST(round(prev.sales * 0.000001, 2) AS DOUBLE) AS prev_sales,
       CAST(cur.sales - prev.sales AS DOUBLE) / NULLIF(CAST(prev.sales AS DOUBLE), 0) AS sales_growth_percentage
FROM g AS cur
LEFT JOIN g AS prev ON prev.country = cur.country AND prev.season_year = cur.season_year - 1
WHERE cur.season_year = (SELECT max(season_year) FROM v)
ORDER BY sales DESC
