-- From messages alone: the latest order and the latest payment per order id, staged as in
-- the stream part of stg_orders and stg_payments, paired on order id, per purchase day.
WITH latest_orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM land_order_events
    ) AS r WHERE rn = 1
),
latest_payments AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM land_payment_events
    ) AS r WHERE rn = 1
),
staged_orders AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(order_purchase_timestamp, 1, 10) || ' ' || substr(order_purchase_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(order_purchase_timestamp, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(order_purchase_timestamp, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(order_purchase_timestamp, -5, 2) AS BIGINT) * 60 + CAST(substr(order_purchase_timestamp, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS ordered_at
    FROM latest_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> ''
      AND order_status NOT IN ('canceled', 'unavailable')
),
staged_payments AS (
    SELECT order_id, TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(18,2)) AS payment_value,
           payment_type
    FROM latest_payments
)
SELECT CAST(o.ordered_at AS DATE) AS day, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(18,2)) AS revenue
FROM staged_orders AS o
JOIN staged_payments AS p ON o.order_id = p.order_id
WHERE p.payment_value > 0 AND p.payment_type <> 'not_defined'
GROUP BY 1
