-- Messages of the three topics, each identity once, that are not JSON objects or carry
-- no order id, with their raw text.
SELECT topic, msg_partition, msg_offset, msg_ts, value
FROM (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM (SELECT DISTINCT * FROM order_messages
          WHERE topic IN ('shop.orders', 'shop.order_items', 'shop.payments')) AS d
) AS m
WHERE json_extract_string(j, '$.order_id') IS NULL
