-- Monthly revenue after newly arrived order and payment messages land: landed rows
-- and landable messages together, compacted to the latest row per order id, staged as in
-- stg_orders and stg_payments, then paired and aggregated as in mart_revenue.
WITH all_order_landing AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date,
           order_estimated_delivery_date, msg_partition, msg_offset, msg_ts
    FROM order_landing
    UNION ALL
    SELECT * FROM land_order_events
),
all_payment_landing AS (
    SELECT order_id, payment_type, payment_value, msg_partition, msg_offset, msg_ts
    FROM payment_landing
    UNION ALL
    SELECT * FROM land_payment_events
),
latest_orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM all_order_landing WHERE order_id IS NOT NULL
    ) AS r WHERE rn = 1
),
latest_payments AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM all_payment_landing WHERE order_id IS NOT NULL
    ) AS r WHERE rn = 1
),
orders_staged AS (
    SELECT order_id, customer_id, order_status,
           date_trunc('second', order_purchase_timestamp) AS ordered_at,
           date_trunc('second', order_approved_at) AS approved_at,
           date_trunc('second', order_delivered_carrier_date) AS shipped_at,
           date_trunc('second', order_delivered_customer_date) AS delivered_at,
           date_trunc('second', order_estimated_delivery_date) AS estimated_at
    FROM order_history
    WHERE order_purchase_timestamp IS NOT NULL
      AND order_status NOT IN ('canceled', 'unavailable')
    UNION ALL
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(order_purchase_timestamp, 1, 10) || ' ' || substr(order_purchase_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(order_purchase_timestamp, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(order_purchase_timestamp, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(order_purchase_timestamp, -5, 2) AS BIGINT) * 60 + CAST(substr(order_purchase_timestamp, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS ordered_at,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(order_approved_at, 1, 10) || ' ' || substr(order_approved_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(order_approved_at, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(order_approved_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(order_approved_at, -5, 2) AS BIGINT) * 60 + CAST(substr(order_approved_at, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS approved_at,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(order_delivered_carrier_date, 1, 10) || ' ' || substr(order_delivered_carrier_date, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(order_delivered_carrier_date, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(order_delivered_carrier_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(order_delivered_carrier_date, -5, 2) AS BIGINT) * 60 + CAST(substr(order_delivered_carrier_date, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS shipped_at,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(order_delivered_customer_date, 1, 10) || ' ' || substr(order_delivered_customer_date, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(order_delivered_customer_date, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(order_delivered_customer_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(order_delivered_customer_date, -5, 2) AS BIGINT) * 60 + CAST(substr(order_delivered_customer_date, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS delivered_at,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(order_estimated_delivery_date, 1, 10) || ' ' || substr(order_estimated_delivery_date, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(order_estimated_delivery_date, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(order_estimated_delivery_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(order_estimated_delivery_date, -5, 2) AS BIGINT) * 60 + CAST(substr(order_estimated_delivery_date, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS estimated_at
    FROM latest_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> ''
      AND order_status NOT IN ('canceled', 'unavailable')
),
payments_staged AS (
    SELECT order_id, payment_type, payment_value FROM (
        SELECT order_id, payment_type, CAST(payment_value AS DECIMAL(18,2)) AS payment_value
        FROM payment_history
        UNION ALL
        SELECT order_id, payment_type,
               TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(18,2)) AS payment_value
        FROM latest_payments
    ) AS u
    WHERE payment_value > 0 AND payment_type <> 'not_defined'
)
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
    FROM orders_staged AS o
    JOIN payments_staged AS p ON o.order_id = p.order_id
    GROUP BY 1
) AS monthly
