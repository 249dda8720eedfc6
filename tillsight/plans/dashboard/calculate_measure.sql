-- 2022 revenue per country and category next to the country's 2022 total.
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT s.country, p.product_category, l.total_sales
      FROM l LEFT JOIN stores s ON s.store_id = l.store_id
             LEFT JOIN products p ON p.product_id = l.product_id
      WHERE year(timezone('UTC', l.order_ts)) = 2022),
g AS (SELECT country, product_category, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS revenue FROM x GROUP BY ALL),
c AS (SELECT country, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS country_revenue FROM x GROUP BY ALL)
SELECT g.country, g.product_category, g.revenue, c.country_revenue,
       CAST(g.revenue AS DOUBLE) / NULLIF(CAST(c.country_revenue AS DOUBLE), 0) AS share_of_country
FROM g JOIN c ON c.country IS NOT DISTINCT FROM g.country
