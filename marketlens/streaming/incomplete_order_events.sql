-- Orders that landed on some of the three topics but not on all.
WITH landed AS (
    SELECT order_id, msg_ts, 1 AS topic FROM order_landing
    UNION ALL SELECT order_id, msg_ts, 1 FROM land_order_events
    UNION ALL SELECT order_id, msg_ts, 2 FROM line_landing
    UNION ALL SELECT order_id, msg_ts, 2 FROM land_item_events
    UNION ALL SELECT order_id, msg_ts, 3 FROM payment_landing
    UNION ALL SELECT order_id, msg_ts, 3 FROM land_payment_events
)
SELECT order_id, bool_or(topic = 1) AS has_order, bool_or(topic = 2) AS has_lines, bool_or(topic = 3) AS has_payment,
       min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM landed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT topic) < 3
