-- Distinct customers and orders per purchase week (Monday start).
SELECT CAST(date_trunc('week', ordered_at) AS DATE) AS week,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS wau,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM stg_orders
WHERE ordered_at IS NOT NULL
GROUP BY 1
