-- Revenue and active customers per UTC month, zero-filled between the first and last month.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month, sum(total_sales) AS revenue, count(DISTINCT customer_id) AS active
      FROM l GROUP BY ALL),
grid AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM g)
SELECT grid.month, CAST(coalesce(g.revenue, 0) AS DECIMAL(38, 4)) AS revenue,
       CAST(coalesce(g.active, 0) AS BIGINT) AS active_customers
FROM grid LEFT JOIN g USING (month)
