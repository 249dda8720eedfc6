-- Revenue per customer_age_range and its share of the view total rounded to whole units.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
g AS (SELECT customer_age_range, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS sales FROM v GROUP BY ALL),
tot AS (SELECT CAST(round(sum(total_sales), 0) AS DECIMAL(38, 0)) AS t FROM v)
SELECT customer_age_range, sales, CAST(sales AS DOUBLE) / NULLIF(CAST(t AS DOUBLE), 0) AS sales_proportion
FROM g CROSS JOIN tot
ORDER BY customer_age_range
