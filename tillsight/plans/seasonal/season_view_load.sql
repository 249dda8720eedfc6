-- The season view: rows with a date outside January 2018, plus season and calendar columns.
SELECT *,
       CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year,
       CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS VARCHAR) || '-' ||
         CAST(CASE WHEN month(date) = 1 THEN year(date) ELSE year(date) + 1 END AS VARCHAR) AS season_label,
       CAST(year(date) AS INTEGER) AS year,
       last_day(date) AS end_date_of_month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][dayofweek(date) + 1] AS weekday_name,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour
FROM season_lines
WHERE date IS NOT NULL
  AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
