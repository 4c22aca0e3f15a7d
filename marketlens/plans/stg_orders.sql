-- History orders plus compacted streamed orders, without canceled or unavailable ones.
-- Streamed times: ISO date and time, T or space, optional fraction, optional Z or
-- +hh:mm offset converted to UTC, cut to whole seconds; anything else is NULL.
SELECT order_id, customer_id, order_status, ordered_at, approved_at, shipped_at,
       delivered_at, estimated_at,
       CAST(date_diff('day', CAST(ordered_at AS DATE), CAST(delivered_at AS DATE)) AS BIGINT)
           AS delivery_days
FROM (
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
    FROM compact_order_landing
    WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> ''
      AND order_status NOT IN ('canceled', 'unavailable')
) AS unified
