-- Lines of the 2021 holiday season sold in German or French stores, toys or decorations.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.line_no, l.order_ts, l.customer_id, l.store_id, l.product_id,
       l.quantity, l.total_sales, l.profit, l.is_promo
FROM l
JOIN stores s ON s.store_id = l.store_id
JOIN products p ON p.product_id = l.product_id
WHERE CAST(timezone('UTC', l.order_ts) AS DATE) BETWEEN DATE '2021-11-01' AND DATE '2022-01-31'
  AND s.country IN ('Germany', 'France')
  AND p.product_category IN ('Toys', 'Decorations')
