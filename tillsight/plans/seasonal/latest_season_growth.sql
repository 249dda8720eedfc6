-- The latest season next to the season before it, with growth fractions.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
s AS (
  SELECT season_year, sum(total_sales) AS sales, sum(quantity) AS quantity, sum(profit) AS profit
  FROM v GROUP BY season_year
),
cur AS (SELECT * FROM s WHERE season_year = (SELECT max(season_year) FROM s))
SELECT cur.season_year,
       CAST(cur.season_year AS VARCHAR) || '-' || CAST(cur.season_year + 1 AS VARCHAR) AS season_label,
       CAST(round(cur.sales * 0.000001, 2) AS DOUBLE) AS sales,
       CAST(round(prev.sales * 0.000001, 2) AS DOUBLE) AS sales_prev_season,
       CAST(round((cur.sales - prev.sales) / NULLIF(prev.sales, 0), 3) AS DOUBLE) AS sales_growth_percentage,
       CAST(trunc(cur.quantity / 1000) AS BIGINT) AS quantity,
       CAST(trunc(prev.quantity / 1000) AS BIGINT) AS quantity_prev_season,
       CAST(round((cur.quantity - prev.quantity) / NULLIF(prev.quantity, 0), 3) AS DOUBLE) AS quantity_growth_percentage,
       CAST(round(cur.profit * 0.000001, 2) AS DOUBLE) AS profit,
       CAST(round(prev.profit * 0.000001, 2) AS DOUBLE) AS profit_prev_season,
       CAST(round((cur.profit - prev.profit) / NULLIF(prev.profit, 0), 3) AS DOUBLE) AS profit_growth_percentage
FROM cur JOIN s AS prev ON prev.season_year = cur.season_year - 1
