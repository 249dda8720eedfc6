-- Rows per gender and weekday (Sunday = 1).
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
)
SELECT gender, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday,
       CASE dayofweek(date) WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
            WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
            ELSE 'Saturday' END AS weekday_name,
       count(*) AS nb_orders
FROM v GROUP BY ALL
ORDER BY 1, 2
