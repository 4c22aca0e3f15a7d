-- Per purchase day: distinct customers and distinct orders.
SELECT CAST(ordered_at AS DATE) AS day,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS dau,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM stg_orders
GROUP BY 1
