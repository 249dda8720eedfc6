-- Each order line once, with its UTC order month.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT *, CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS order_month FROM l
