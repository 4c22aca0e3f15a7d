-- Orders per current status: the status of each order's latest landed message.
SELECT order_status, CAST(count(*) AS BIGINT) AS orders
FROM (
    SELECT order_status, row_number() OVER (PARTITION BY order_id
                                            ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM land_order_events
) AS ranked
WHERE rn = 1
GROUP BY order_status
