-- Monthly category margin against the category's overall margin.
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT p.product_category, CAST(date_trunc('month', timezone('UTC', l.order_ts)) AS DATE) AS month,
             l.total_sales, l.profit
      FROM l LEFT JOIN products p ON p.product_id = l.product_id),
g AS (SELECT product_category, month, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS revenue,
             CAST(sum(profit) AS DECIMAL(38, 4)) AS profit FROM x GROUP BY ALL),
o AS (SELECT product_category, CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(total_sales) AS DOUBLE), 0) AS overall_margin
      FROM x GROUP BY ALL)
SELECT g.product_category, g.month, g.revenue, g.profit,
       CAST(g.profit AS DOUBLE) / NULLIF(CAST(g.revenue AS DOUBLE), 0) AS margin,
       o.overall_margin,
       CAST(g.profit AS DOUBLE) / NULLIF(CAST(g.revenue AS DOUBLE), 0) - o.overall_margin AS margin_gap
FROM g JOIN o ON o.product_category IS NOT DISTINCT FROM g.product_category
