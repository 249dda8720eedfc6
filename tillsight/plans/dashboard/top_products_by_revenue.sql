-- Ten products with the highest revenue.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT product_id, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS revenue FROM l GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS product_rank,
       g.product_id, p.product_name, g.revenue
FROM g LEFT JOIN products p USING (product_id)
ORDER BY product_rank
LIMIT 10
