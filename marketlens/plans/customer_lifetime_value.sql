-- Per person: distinct orders, first and last purchase, paid revenue over order-payment pairs.
SELECT c.customer_unique_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       min(o.ordered_at) AS first_ordered_at, max(o.ordered_at) AS last_ordered_at,
       CAST(coalesce(sum(p.payment_value), 0) AS DECIMAL(18,2)) AS revenue
FROM stg_orders AS o
JOIN stg_customers AS c ON o.customer_id = c.customer_id
LEFT JOIN stg_payments AS p ON o.order_id = p.order_id
WHERE o.ordered_at IS NOT NULL
GROUP BY c.customer_unique_id
