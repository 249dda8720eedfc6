-- Rows per hour read from the clock text; unreadable or missing times form the NULL hour.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
)
SELECT CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour,
       count(*) AS nb_orders
FROM v GROUP BY ALL
ORDER BY 1
