-- Per buyer state (NULL for unknown customers): distinct orders, customers, paid revenue.
SELECT c.customer_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers,
       CAST(sum(p.payment_value) AS DECIMAL(18,2)) AS revenue
FROM stg_orders AS o
JOIN stg_payments AS p ON o.order_id = p.order_id
LEFT JOIN stg_customers AS c ON o.customer_id = c.customer_id
GROUP BY 1
