-- Season by channel revenue, one column per channel spelled exactly.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
)
SELECT season_year,
       CAST(sum(total_sales) FILTER (WHERE purchase_type = 'Online') AS DECIMAL(38, 4)) AS online_sales,
       CAST(sum(total_sales) FILTER (WHERE purchase_type = 'Store') AS DECIMAL(38, 4)) AS store_sales,
       CAST(sum(total_sales) FILTER (WHERE purchase_type = 'Market') AS DECIMAL(38, 4)) AS market_sales
FROM v GROUP BY season_year
