-- Revenue by country and city over all seasons.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
)
SELECT country, city, CAST(round(sum(total_sales) * 0.000001, 2) AS DOUBLE) AS sales
FROM v GROUP BY country, city
ORDER BY country, sales DESC, city
