-- Per month and payment type over order-payment pairs: pairs, distinct orders, value and
-- share of the month's value.
SELECT month, payment_type, payments, orders, CAST(value AS DECIMAL(18,2)) AS value,
       CAST(CAST((2 * cents * 10000 + month_cents) // (2 * month_cents) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) AS value_share_pct
FROM (
    SELECT *, sum(cents) OVER (PARTITION BY month) AS month_cents
    FROM (
        SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, p.payment_type,
               CAST(count(*) AS BIGINT) AS payments,
               CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
               sum(p.payment_value) AS value,
               CAST(sum(p.payment_value) * 100 AS HUGEINT) AS cents
        FROM stg_orders AS o
        JOIN stg_payments AS p ON o.order_id = p.order_id
        GROUP BY 1, 2
    ) AS mix
) AS with_total
