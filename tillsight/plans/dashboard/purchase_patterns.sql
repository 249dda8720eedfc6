-- Orders per buying customer, mean order value and repeat share per customer segment.
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT sh.customer_segment, l.customer_id, l.order_id, l.total_sales
      FROM l LEFT JOIN shoppers sh ON sh.customer_id = l.customer_id
      WHERE l.customer_id IS NOT NULL),
c AS (SELECT customer_segment, customer_id, count(DISTINCT order_id) AS n FROM x GROUP BY ALL)
SELECT s.customer_segment, cs.customers, s.orders,
       CAST(s.orders AS DOUBLE) / cs.customers AS orders_per_customer,
       CAST(s.revenue AS DOUBLE) / NULLIF(s.orders, 0) AS mean_order_value,
       CAST(cs.repeaters AS DOUBLE) / cs.customers AS repeat_share
FROM (SELECT customer_segment, count(DISTINCT order_id) AS orders, sum(total_sales) AS revenue
      FROM x GROUP BY ALL) s
JOIN (SELECT customer_segment, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeaters
      FROM c GROUP BY ALL) cs
  ON cs.customer_segment IS NOT DISTINCT FROM s.customer_segment
