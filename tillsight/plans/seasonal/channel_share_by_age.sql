-- Within each age band, revenue per purchase_type and its share of the band (no total for a NULL band).
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
g AS (SELECT customer_age_range, purchase_type, sum(total_sales) AS sales FROM v GROUP BY ALL),
band AS (SELECT customer_age_range, sum(total_sales) AS band_sales FROM v GROUP BY ALL)
SELECT g.customer_age_range, g.purchase_type,
       CAST(round(g.sales * 0.000001, 2) AS DOUBLE) AS sales,
       CAST(round(band.band_sales * 0.000001, 2) AS DOUBLE) AS total_sales,
       CAST(round(g.sales / NULLIF(band.band_sales, 0), 3) AS DOUBLE) AS sales_proportion
FROM g LEFT JOIN band ON band.customer_age_range = g.customer_age_range
ORDER BY 1, 2
