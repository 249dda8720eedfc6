-- Store revenue per month next to the store's previous month with sales.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT store_id, CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS revenue FROM l GROUP BY ALL)
SELECT store_id, month, revenue,
       lag(month) OVER w AS prev_month,
       lag(revenue) OVER w AS prev_revenue,
       CAST(datediff('month', lag(month) OVER w, month) AS INTEGER) AS months_gap
FROM g
WINDOW w AS (PARTITION BY store_id ORDER BY month)
