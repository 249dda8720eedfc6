-- The largest season year of the view and its label.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
)
SELECT max(season_year) AS latest_season_year,
       CAST(max(season_year) AS VARCHAR) || '-' || CAST(max(season_year) + 1 AS VARCHAR) AS season_label
FROM v
