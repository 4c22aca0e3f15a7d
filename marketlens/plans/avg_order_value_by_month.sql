-- Revenue per distinct paid order per purchase month, half up to cents.
SELECT month, orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST((2 * cents + orders) // (2 * orders) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
           AS avg_order_value
FROM (
    SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
           sum(p.payment_value) AS revenue,
           CAST(sum(p.payment_value) * 100 AS HUGEINT) AS cents
    FROM stg_orders AS o
    JOIN stg_payments AS p ON o.order_id = p.order_id
    GROUP BY 1
) AS monthly
