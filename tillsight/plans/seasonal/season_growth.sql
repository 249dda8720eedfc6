-- Year-over-year growth of seasons whose previous year has rows.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
s AS (SELECT season_year, sum(total_sales) AS sales FROM v GROUP BY season_year)
SELECT cur.season_year,
       CAST(cur.season_year AS VARCHAR) || '-' || CAST(cur.season_year + 1 AS VARCHAR) AS season_label,
       CAST(round(cur.sales * 0.000001, 2) AS DOUBLE) AS sales,
       CAST(round(prev.sales * 0.000001, 2) AS DOUBLE) AS sales_prev_season,
       CAST(round((cur.sales - prev.sales) / NULLIF(prev.sales, 0), 3) AS DOUBLE) AS growth_yoy
FROM s AS cur JOIN s AS prev ON prev.season_year = cur.season_year - 1
