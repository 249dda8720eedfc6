-- Revenue before and after each store's opening and closing, and of the other stores in its city.
WITH l AS (SELECT DISTINCT * FROM order_lines), r AS (SELECT DISTINCT * FROM past_receipts),
s AS (
  SELECT store_id, CAST(timezone('UTC', order_ts) AS DATE) AS day, total_sales FROM l
  UNION ALL SELECT store_id, CAST(timezone('UTC', sold_at) AS DATE), total_sales FROM r
),
d AS (SELECT min(day) AS first_day, max(day) AS last_day FROM s),
e AS (
  SELECT store_id, country, city, 'opened' AS event, opened_on AS event_date FROM stores WHERE opened_on IS NOT NULL
  UNION ALL SELECT store_id, country, city, 'closed', closed_on FROM stores WHERE closed_on IS NOT NULL
),
days AS (
  SELECT e.*, CAST(greatest(0, least(event_date - first_day, last_day - first_day + 1)) AS INTEGER) AS days_before,
         CAST(last_day - first_day + 1 AS INTEGER) - days_before AS days_after
  FROM e, d
),
own AS (
  SELECT e.store_id, event, sum(total_sales) FILTER (WHERE day < event_date) AS before,
         sum(total_sales) FILTER (WHERE day >= event_date) AS after
  FROM e JOIN s ON s.store_id = e.store_id GROUP BY ALL
),
near AS (
  SELECT e.store_id, event, sum(total_sales) FILTER (WHERE day < event_date) AS before,
         sum(total_sales) FILTER (WHERE day >= event_date) AS after
  FROM e JOIN stores o ON o.country = e.country AND o.city = e.city AND o.store_id <> e.store_id
  JOIN s ON s.store_id = o.store_id GROUP BY ALL
)
SELECT store_id, event, event_date, days_before, days_after,
       coalesce(own.before, 0) AS revenue_before, coalesce(own.after, 0) AS revenue_after,
       CAST(coalesce(own.before, 0) AS DOUBLE) / nullif(days_before, 0) AS daily_before,
       CAST(coalesce(own.after, 0) AS DOUBLE) / nullif(days_after, 0) AS daily_after,
       CAST(coalesce(near.before, 0) AS DOUBLE) / nullif(days_before, 0) AS neighbour_daily_before,
       CAST(coalesce(near.after, 0) AS DOUBLE) / nullif(days_after, 0) AS neighbour_daily_after
FROM days LEFT JOIN own USING (store_id, event) LEFT JOIN near USING (store_id, event)
