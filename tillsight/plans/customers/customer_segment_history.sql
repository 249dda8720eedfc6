-- Every customer scored at every month end from the lines up to it; equal months merged into periods.
WITH l AS (
  SELECT DISTINCT order_id, line_no, customer_id, total_sales, CAST(timezone('UTC', order_ts) AS DATE) AS day
  FROM order_lines
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM l
),
ref_date AS (SELECT month, max(day) AS as_of FROM months JOIN l ON day <= last_day(month) GROUP BY month),
m AS (
  SELECT month, customer_id, CAST(max(as_of) - max(day) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS frequency, sum(total_sales) AS monetary
  FROM ref_date JOIN l ON day <= last_day(month)
  WHERE customer_id IS NOT NULL GROUP BY month, customer_id
),
vals AS (
  SELECT month, 'r' AS metric, CAST(recency_days AS DECIMAL(28, 4)) AS x FROM m
  UNION ALL SELECT month, 'f', CAST(frequency AS DECIMAL(28, 4)) FROM m
  UNION ALL SELECT month, 'm', CAST(monetary AS DECIMAL(28, 4)) FROM m
),
ranked AS (
  SELECT month, metric, x, row_number() OVER (PARTITION BY month, metric ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY month, metric) AS n
  FROM vals
),
h AS (
  SELECT month, metric, n, i * (n + 1) // 5 AS rank, i * (n + 1) % 5 AS rem
  FROM (SELECT DISTINCT month, metric, n FROM ranked), (SELECT unnest([1, 2, 3, 4]) AS i)
),
t AS (
  SELECT month, metric, n, greatest(1, least(rank, n)) AS lo, CASE WHEN rank < 1 OR rank >= n THEN 0 ELSE rem END AS rem
  FROM h
),
-- Cut points times 5, kept exact in decimal; one list per month and measure.
cuts AS (
  SELECT t.month, t.metric, list(a.x * 5 + (b.x - a.x) * t.rem) AS cut5
  FROM t
  JOIN ranked a ON a.month = t.month AND a.metric = t.metric AND a.rn = t.lo
  JOIN ranked b ON b.month = t.month AND b.metric = t.metric AND b.rn = least(t.lo + 1, t.n)
  GROUP BY ALL
),
scored AS (
  SELECT m.month, customer_id,
         5 - len(list_filter(r.cut5, lambda c: c < m.recency_days * 5)) AS r,
         1 + len(list_filter(f.cut5, lambda c: c < m.frequency * 5)) AS f,
         1 + len(list_filter(v.cut5, lambda c: c < m.monetary * 5)) AS v
  FROM m
  JOIN cuts r ON r.month = m.month AND r.metric = 'r'
  JOIN cuts f ON f.month = m.month AND f.metric = 'f'
  JOIN cuts v ON v.month = m.month AND v.metric = 'm'
),
seg AS (
  SELECT month, customer_id,
         CASE WHEN r >= 4 AND f >= 4 AND v >= 4 THEN 'high_value' WHEN r = 1 THEN 'churned'
              WHEN r = 2 AND (f >= 3 OR v >= 3) THEN 'at_risk' WHEN r = 2 THEN 'dormant'
              WHEN f >= 4 THEN 'loyal' ELSE 'regular' END AS segment
  FROM scored
),
runs AS (
  SELECT *, date_diff('month', DATE '2000-01-01', month)
            - row_number() OVER (PARTITION BY customer_id, segment ORDER BY month) AS run
  FROM seg
)
SELECT customer_id, min(month) AS from_month, max(month) AS to_month, segment, CAST(count(*) AS INTEGER) AS months,
       max(month) = (SELECT max(month) FROM months) AS is_current
FROM runs GROUP BY customer_id, segment, run
