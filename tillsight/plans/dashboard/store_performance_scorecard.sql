-- Per listed store and year: revenue, profit, margin, growth and rank within the country.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT l.store_id, CAST(year(timezone('UTC', l.order_ts)) AS INTEGER) AS order_year, s.country,
             CAST(sum(l.total_sales) AS DECIMAL(38, 4)) AS revenue,
             CAST(sum(l.profit) AS DECIMAL(38, 4)) AS profit
      FROM l JOIN stores s ON s.store_id = l.store_id GROUP BY ALL)
SELECT g.store_id, g.order_year, g.country, g.revenue, g.profit,
       CAST(g.profit AS DOUBLE) / NULLIF(CAST(g.revenue AS DOUBLE), 0) AS margin,
       p.revenue AS prev_revenue,
       CAST(g.revenue - p.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) AS growth,
       CAST(dense_rank() OVER (PARTITION BY g.country, g.order_year ORDER BY g.revenue DESC) AS INTEGER) AS country_rank
FROM g LEFT JOIN g AS p ON p.store_id = g.store_id AND p.order_year = g.order_year - 1
