-- Three highest-revenue stores per country.
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT store_id, CAST(sum(total_sales) AS DECIMAL(38, 4)) AS revenue FROM l GROUP BY ALL),
r AS (SELECT s.country, CAST(row_number() OVER (PARTITION BY s.country ORDER BY g.revenue DESC, g.store_id) AS INTEGER) AS store_rank,
             g.store_id, s.store_name, g.revenue
      FROM g JOIN stores s USING (store_id))
SELECT * FROM r WHERE store_rank <= 3
