-- Promotional and regular revenue per UTC year.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(year(timezone('UTC', order_ts)) AS INTEGER) AS order_year,
       CAST(coalesce(sum(total_sales) FILTER (WHERE is_promo), 0) AS DECIMAL(38, 4)) AS promo_revenue,
       CAST(coalesce(sum(total_sales) FILTER (WHERE NOT is_promo OR is_promo IS NULL), 0) AS DECIMAL(38, 4)) AS regular_revenue,
       CAST(coalesce(sum(total_sales) FILTER (WHERE is_promo), 0) AS DOUBLE)
         / NULLIF(CAST(sum(total_sales) AS DOUBLE), 0) AS promo_share
FROM l GROUP BY ALL
