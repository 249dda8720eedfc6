-- Yearly revenue, profit, cost and quantity in long form.
WITH l AS (SELECT DISTINCT * FROM order_lines),
y AS (SELECT CAST(year(timezone('UTC', order_ts)) AS INTEGER) AS order_year,
             CAST(sum(total_sales) AS DECIMAL(38, 4)) AS revenue,
             CAST(sum(profit) AS DECIMAL(38, 4)) AS profit,
             CAST(sum(cost) AS DECIMAL(38, 4)) AS cost,
             CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity
      FROM l GROUP BY ALL)
SELECT order_year, 'revenue' AS metric, revenue AS value FROM y WHERE revenue IS NOT NULL
UNION ALL SELECT order_year, 'profit', profit FROM y WHERE profit IS NOT NULL
UNION ALL SELECT order_year, 'cost', cost FROM y WHERE cost IS NOT NULL
UNION ALL SELECT order_year, 'quantity', quantity FROM y WHERE quantity IS NOT NULL
