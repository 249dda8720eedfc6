-- KPIs per UTC year and store country.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(year(timezone('UTC', l.order_ts)) AS INTEGER) AS order_year, s.country,
       CAST(sum(l.total_sales) AS DECIMAL(38, 4)) AS revenue,
       CAST(sum(l.profit) AS DECIMAL(38, 4)) AS profit,
       CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(sum(l.profit) AS DOUBLE) / NULLIF(CAST(sum(l.total_sales) AS DOUBLE), 0) AS margin,
       count(DISTINCT l.order_id) AS orders
FROM l LEFT JOIN stores s ON s.store_id = l.store_id
GROUP BY ALL
