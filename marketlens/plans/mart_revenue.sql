-- Per purchase month over staged order rows paired with staged payments of the same order:
-- distinct orders, payment total, total per pair (avg_check) and per distinct customer (arpu),
-- ratios rounded half up to cents in integer arithmetic.
SELECT month, orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(CAST((2 * cents + pairs) // (2 * pairs) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_check,
       CAST(CAST((2 * cents + customers) // (2 * customers) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS arpu
FROM (
    SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
           sum(p.payment_value) AS revenue,
           CAST(sum(p.payment_value) * 100 AS HUGEINT) AS cents,
           CAST(count(*) AS HUGEINT) AS pairs,
           CAST(count(DISTINCT o.customer_id) AS HUGEINT) AS customers
    FROM stg_orders AS o
    JOIN stg_payments AS p ON o.order_id = p.order_id
    GROUP BY 1
) AS monthly
