-- In-season rows (November, December, January) of seasons covering all three months.
WITH s AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL AND month(date) IN (11, 12, 1)
),
full_seasons AS (
  SELECT season_year FROM s GROUP BY season_year HAVING count(DISTINCT month(date)) = 3
)
SELECT s.*, CAST(season_year AS VARCHAR) || '-' || CAST(season_year + 1 AS VARCHAR) AS season_label
FROM s WHERE season_year IN (SELECT season_year FROM full_seasons)
