-- Each order line once with product, store and shopper attributes.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.line_no, l.order_ts, CAST(timezone('UTC', l.order_ts) AS DATE) AS order_date,
       l.customer_id, l.store_id, l.product_id, l.purchase_type, l.payment_method, l.quantity,
       l.unit_price, l.gross_sales, l.discount_amount, l.total_sales, l.cost, l.profit, l.is_promo,
       p.product_name, p.product_category, s.country, s.city, s.store_type,
       sh.customer_segment, sh.gender
FROM l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN shoppers sh ON sh.customer_id = l.customer_id
