-- First message per order among landed rows and landable order messages (each partition and
-- offset once); per UTC arrival day: orders, those purchased on an earlier day, largest lag
-- in days over the day's orders whose purchase time parses.
WITH arrivals AS (
    SELECT DISTINCT ON (msg_partition, msg_offset)
           order_id, order_purchase_timestamp, msg_partition, msg_offset, msg_ts
    FROM (
        SELECT order_id, order_purchase_timestamp, msg_partition, msg_offset, msg_ts FROM order_landing
        UNION ALL
        SELECT order_id, order_purchase_timestamp, msg_partition, msg_offset, msg_ts FROM land_order_events
    ) AS u
    WHERE order_id IS NOT NULL
),
firsts AS (
    SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS arrival_day,
           CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN try_strptime(substr(order_purchase_timestamp, 1, 10) || ' ' || substr(order_purchase_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S')
                     - to_minutes(CASE WHEN regexp_matches(order_purchase_timestamp, '[+-]\d{2}:\d{2}$')
                                       THEN (CASE WHEN substr(order_purchase_timestamp, -6, 1) = '-' THEN -1 ELSE 1 END)
                                            * (CAST(substr(order_purchase_timestamp, -5, 2) AS BIGINT) * 60 + CAST(substr(order_purchase_timestamp, -2, 2) AS BIGINT))
                                       ELSE 0 END)
           END AS DATE) AS purchase_day
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY msg_ts, msg_partition, msg_offset) AS rn
        FROM arrivals
    ) AS ranked
    WHERE rn = 1
)
SELECT arrival_day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE purchase_day < arrival_day) AS BIGINT) AS late_orders,
       CAST(max(date_diff('day', purchase_day, arrival_day)) AS INTEGER) AS max_lag_days
FROM firsts
GROUP BY arrival_day
