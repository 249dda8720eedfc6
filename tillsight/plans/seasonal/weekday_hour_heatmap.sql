-- Full weekday by hour grid of rows and revenue, zero-filled.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
c AS (
  SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS weekday,
         CAST(substr(time, 1, 2) AS INTEGER) AS hour,
         count(*) AS n, sum(total_sales) AS s
  FROM v
  WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  GROUP BY ALL
),
grid AS (
  SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
  FROM range(1, 8) AS a(w), range(0, 24) AS b(h)
)
SELECT grid.weekday,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][grid.weekday] AS weekday_name,
       grid.hour,
       CAST(coalesce(c.n, 0) AS BIGINT) AS nb_orders,
       CAST(coalesce(c.s, 0) AS DECIMAL(38, 4)) AS sales
FROM grid LEFT JOIN c USING (weekday, hour)
ORDER BY 1, 3
