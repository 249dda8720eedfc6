-- Revenue, quantity, cost and profit per season, scaled and rounded on exact sums.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
)
SELECT season_year,
       CAST(season_year AS VARCHAR) || '-' || CAST(season_year + 1 AS VARCHAR) AS season_label,
       CAST(round(sum(total_sales) * 0.000001, 2) AS DOUBLE) AS sales,
       CAST(round(CAST(sum(quantity) AS DECIMAL(28, 0)) * 0.001, 1) AS DOUBLE) AS quantity,
       CAST(round(sum(cost) * 0.000001, 2) AS DOUBLE) AS cost,
       CAST(round(sum(profit) * 0.000001, 2) AS DOUBLE) AS profit
FROM v
GROUP BY season_year
