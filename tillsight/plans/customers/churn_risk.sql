-- Customers and past revenue in the at-risk and dormant segments.
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE true ),
ref_date AS (SELECT max(CAST(timezone('UTC', order_ts) AS DATE)) AS as_of FROM l),
c AS (
  SELECT customer_id,
         max(CAST(timezone('UTC', order_ts) AS DATE)) AS last_order_date,
         count(DISTINCT order_id) AS frequency,
         CAST(sum(total_sales) AS DECIMAL(38, 4)) AS monetary,
         count(*) AS lines,
         count(*) FILTER (WHERE is_promo) AS promo_lines,
         sum(total_sales) FILTER (WHERE is_promo) AS promo_sales,
         count(*) FILTER (WHERE NOT is_promo) AS regular_lines,
         sum(total_sales) FILTER (WHERE NOT is_promo) AS regular_sales,
         count(*) FILTER (WHERE discount_rate > 0) AS discounted_lines,
         sum(discount_rate) FILTER (WHERE discount_rate > 0) AS discount_rate_sum,
         sum(discount_amount) AS discount_amount,
         sum(gross_sales) AS gross_sales
  FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id
),
m AS (SELECT c.*, CAST(as_of - last_order_date AS INTEGER) AS recency_days FROM c, ref_date),
vals AS (
  SELECT 'r' AS metric, CAST(recency_days AS DECIMAL(28, 4)) AS x FROM m
  UNION ALL SELECT 'f', CAST(frequency AS DECIMAL(28, 4)) FROM m
  UNION ALL SELECT 'm', CAST(monetary AS DECIMAL(28, 4)) FROM m
),
ranked AS (
  SELECT metric, x, row_number() OVER (PARTITION BY metric ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY metric) AS n
  FROM vals
),
t AS (
  SELECT metric, n,
         CASE WHEN (i * (n + 1)) // 5 < 1 THEN 1 WHEN (i * (n + 1)) // 5 >= n THEN n
              ELSE (i * (n + 1)) // 5 END AS lo,
         CASE WHEN (i * (n + 1)) // 5 < 1 OR (i * (n + 1)) // 5 >= n THEN 0
              ELSE (i * (n + 1)) % 5 END AS rem
  FROM (SELECT DISTINCT metric, n FROM ranked), (SELECT unnest([1, 2, 3, 4]) AS i)
),
-- Cut points times 5, kept exact in decimal.
cuts AS (
  SELECT t.metric, a.x * 5 + (b.x - a.x) * t.rem AS cut5
  FROM t t
  JOIN ranked a ON a.metric = t.metric AND a.rn = t.lo
  JOIN ranked b ON b.metric = t.metric AND b.rn = least(t.lo + 1, t.n)
),
scored AS (
  SELECT m.*,
         CAST(5 - (SELECT count(*) FROM cuts k WHERE k.metric = 'r' AND k.cut5 < m.recency_days * 5) AS INTEGER) AS r_score,
         CAST(1 + (SELECT count(*) FROM cuts k WHERE k.metric = 'f' AND k.cut5 < m.frequency * 5) AS INTEGER) AS f_score,
         CAST(1 + (SELECT count(*) FROM cuts k WHERE k.metric = 'm' AND k.cut5 < m.monetary * 5) AS INTEGER) AS m_score
  FROM m
),
seg AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
         CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'high_value'
              WHEN r_score = 1 THEN 'churned'
              WHEN r_score = 2 AND (f_score >= 3 OR m_score >= 3) THEN 'at_risk'
              WHEN r_score = 2 THEN 'dormant'
              WHEN f_score >= 4 THEN 'loyal'
              ELSE 'regular' END AS segment
  FROM scored
)
SELECT count(*) FILTER (WHERE segment IN ('at_risk', 'dormant')) AS customers_at_risk,
       CAST(coalesce(sum(monetary) FILTER (WHERE segment IN ('at_risk', 'dormant')), 0) AS DECIMAL(38, 4)) AS revenue_at_risk,
       CAST(count(*) FILTER (WHERE segment IN ('at_risk', 'dormant')) AS DOUBLE) / NULLIF(count(*), 0) AS customer_share,
       CAST(coalesce(sum(monetary) FILTER (WHERE segment IN ('at_risk', 'dormant')), 0) AS DOUBLE)
         / NULLIF(CAST(sum(monetary) AS DOUBLE), 0) AS revenue_share
FROM seg
