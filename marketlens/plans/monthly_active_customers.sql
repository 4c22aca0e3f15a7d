-- Distinct customers, persons (of known customer ids) and orders per purchase month.
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS mau,
       CAST(count(DISTINCT c.customer_unique_id) AS BIGINT) AS persons,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM stg_orders AS o
LEFT JOIN stg_customers AS c ON o.customer_id = c.customer_id
WHERE o.ordered_at IS NOT NULL
GROUP BY 1
