-- Per customer id: first staged purchase, its month, distinct orders.
SELECT customer_id, min(ordered_at) AS first_ordered_at,
       CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM stg_orders
WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY customer_id
