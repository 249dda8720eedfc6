-- Per product: revenue, share of the whole-unit grand total, units, prices, profit ratio.
WITH v AS (
  SELECT *,
         CAST(CASE WHEN month(date) = 1 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS season_year
  FROM season_lines
  WHERE date IS NOT NULL
    AND NOT (date >= DATE '2018-01-01' AND date < DATE '2018-02-01')
),
tot AS (SELECT round(sum(total_sales), 0) AS t FROM v),
g AS (SELECT product_category, product_name, sum(total_sales) AS sales, sum(profit) AS profit,
             sum(quantity) AS quantity, min(unit_price) AS lo, max(unit_price) AS hi,
             sum(unit_price) AS price_sum, count(unit_price) AS price_count
      FROM v GROUP BY ALL)
SELECT product_category, product_name,
       CAST(round(sales * 0.000001, 2) AS DOUBLE) AS sales,
       CAST(round(sales / NULLIF(t, 0), 3) AS DOUBLE) AS sales_proportion,
       CAST(quantity AS BIGINT) AS quantity,
       CAST(lo AS DOUBLE) AS min_unit_price,
       CAST(hi AS DOUBLE) AS max_unit_price,
       CAST(round(price_sum / NULLIF(price_count, 0), 2) AS DOUBLE) AS avg_unit_price,
       CAST(round(profit / NULLIF(sales, 0), 4) AS DOUBLE) AS profit_ratio
FROM g CROSS JOIN tot
ORDER BY 1, 2
