-- Monthly revenue and profit per category, with growth on the calendar month before.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (
  SELECT CAST(date_trunc('month', timezone('UTC', l.order_ts)) AS DATE) AS month, p.product_category,
         CAST(sum(l.total_sales) AS DECIMAL(38, 4)) AS revenue,
         CAST(sum(l.profit) AS DECIMAL(38, 4)) AS profit
  FROM l LEFT JOIN products p ON p.product_id = l.product_id
  GROUP BY ALL
)
SELECT g.month, g.product_category, g.revenue, g.profit, prev.revenue AS prev_revenue,
       CAST(g.revenue - prev.revenue AS DOUBLE) / NULLIF(CAST(prev.revenue AS DOUBLE), 0) AS revenue_growth
FROM g LEFT JOIN g AS prev
  ON prev.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
 AND prev.product_category IS NOT DISTINCT FROM g.product_category
