-- Customers by month of first order, on a full grid of months since.
WITH l AS (
  SELECT DISTINCT order_id, line_no, customer_id, total_sales,
         CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month
  FROM order_lines WHERE customer_id IS NOT NULL
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM l GROUP BY customer_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size,
         unnest(range(CAST(date_diff('month', cohort_month, (SELECT max(month) FROM l)) AS BIGINT) + 1)) AS months_since
  FROM size
),
a AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
         count(DISTINCT customer_id) AS active_customers, sum(total_sales) AS revenue
  FROM l JOIN c USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, coalesce(active_customers, 0) AS active_customers,
       coalesce(active_customers, 0) / cohort_size AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN a USING (cohort_month, months_since)
