-- Volume and price effects of each season's revenue change.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
s AS (SELECT season_year, sum(total_sales) AS r, sum(quantity) AS q FROM v GROUP BY ALL)
SELECT cur.season_year,
       CAST(cur.r AS DOUBLE) AS revenue,
       CAST(prev.r AS DOUBLE) AS prev_revenue,
       CAST(cur.r - prev.r AS DOUBLE) AS revenue_change,
       CASE WHEN cur.q <> 0 AND prev.q <> 0 THEN
         (CAST(cur.q AS DOUBLE) - prev.q) * (CAST(prev.r AS DOUBLE) / prev.q) END AS volume_effect,
       CASE WHEN cur.q <> 0 AND prev.q <> 0 THEN
         (CAST(cur.r AS DOUBLE) / cur.q - CAST(prev.r AS DOUBLE) / prev.q) * cur.q END AS price_effect
FROM s AS cur JOIN s AS prev ON prev.season_year = cur.season_year - 1
