-- Months below the previous calendar month, with the drop and the position in a run of declines.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month, sum(total_sales) AS revenue FROM l GROUP BY ALL),
grid AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM g),
m AS (SELECT grid.month, CAST(coalesce(g.revenue, 0) AS DECIMAL(38, 4)) AS revenue
      FROM grid LEFT JOIN g USING (month)),
d AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
             coalesce(revenue < lag(revenue) OVER (ORDER BY month), false) AS decline
      FROM m),
r AS (SELECT *, sum(CASE WHEN decline THEN 0 ELSE 1 END) OVER (ORDER BY month) AS run FROM d)
SELECT month, revenue, prev_revenue, CAST(prev_revenue - revenue AS DECIMAL(38, 4)) AS revenue_drop,
       CAST(row_number() OVER (PARTITION BY run ORDER BY month) - 1 AS INTEGER) AS run_position
FROM r
QUALIFY decline
