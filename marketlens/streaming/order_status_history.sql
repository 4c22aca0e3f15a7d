-- One row per stretch of an order's messages with the same status.
WITH messages AS (
    SELECT DISTINCT ON (msg_partition, msg_offset) order_id, order_status, msg_ts, msg_partition, msg_offset
    FROM (SELECT order_id, order_status, msg_ts, msg_partition, msg_offset FROM order_landing UNION ALL
          SELECT order_id, order_status, msg_ts, msg_partition, msg_offset FROM land_order_events)
    WHERE order_id IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER arrival = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER arrival AS starts
    FROM messages WINDOW arrival AS (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT order_id, (row_number() OVER arrival)::INTEGER AS version, order_status, msg_ts AS valid_from,
       lead(msg_ts) OVER arrival AS valid_to
FROM marked WHERE starts WINDOW arrival AS (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset)
