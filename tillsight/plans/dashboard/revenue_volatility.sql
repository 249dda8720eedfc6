-- Spread of zero-filled monthly revenue.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month, sum(total_sales) AS revenue FROM l GROUP BY ALL),
grid AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM g),
m AS (SELECT CAST(coalesce(g.revenue, 0) AS DOUBLE) AS revenue FROM grid LEFT JOIN g USING (month))
SELECT count(*) AS months, avg(revenue) AS mean_revenue, stddev_samp(revenue) AS stddev_revenue,
       stddev_samp(revenue) / NULLIF(avg(revenue), 0) AS cv
FROM m
