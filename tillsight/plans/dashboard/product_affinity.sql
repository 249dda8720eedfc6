-- Pairs of products in a common order, by joining each order's products with themselves.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
s AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders_together, sa.orders AS orders_a, sb.orders AS orders_b,
       orders_together / sa.orders AS confidence_a_to_b,
       orders_together / sb.orders AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT order_id) FROM b) / (sa.orders::DOUBLE * sb.orders) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
