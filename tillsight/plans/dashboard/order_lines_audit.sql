-- Lines that break each rule, with their revenue and share of all lines.
WITH l AS (
  SELECT DISTINCT o.*, CAST(timezone('UTC', order_ts) AS DATE) AS day,
         s.store_id AS store, p.product_id AS product, c.customer_id AS customer, opened_on, closed_on, launched_on
  FROM order_lines o LEFT JOIN stores s ON s.store_id = o.store_id
  LEFT JOIN products p ON p.product_id = o.product_id LEFT JOIN shoppers c ON c.customer_id = o.customer_id
),
split AS (
  SELECT order_id FROM (SELECT DISTINCT order_id, customer_id, store_id, order_ts FROM l) GROUP BY order_id HAVING count(*) > 1
),
b AS (
  SELECT 'unknown_store' AS rule, store_id IS NOT NULL AND store IS NULL AS broken, total_sales FROM l
  UNION ALL SELECT 'unknown_product', product_id IS NOT NULL AND product IS NULL, total_sales FROM l
  UNION ALL SELECT 'unknown_customer', customer_id IS NOT NULL AND customer IS NULL, total_sales FROM l
  UNION ALL SELECT 'wrong_gross', abs(gross_sales - quantity * unit_price) >= 0.0001, total_sales FROM l
  UNION ALL SELECT 'wrong_discount', abs(discount_amount - gross_sales * discount_rate) >= 0.0001, total_sales FROM l
  UNION ALL SELECT 'wrong_total', abs(total_sales - (gross_sales - discount_amount)) >= 0.0001, total_sales FROM l
  UNION ALL SELECT 'wrong_profit', abs(profit - (total_sales - cost)) >= 0.0001, total_sales FROM l
  UNION ALL SELECT 'missing_cost', cost IS NULL, total_sales FROM l
  UNION ALL SELECT 'before_opening', day < opened_on, total_sales FROM l
  UNION ALL SELECT 'after_closing', day > closed_on, total_sales FROM l
  UNION ALL SELECT 'before_launch', day < launched_on, total_sales FROM l
  UNION ALL SELECT 'split_order', order_id IN (SELECT order_id FROM split), total_sales FROM l
)
SELECT rule, count(*) FILTER (WHERE broken) AS lines, coalesce(sum(total_sales) FILTER (WHERE broken), 0) AS revenue,
       count(*) FILTER (WHERE broken) / (SELECT count(*) FROM l) AS line_share
FROM b GROUP BY rule
