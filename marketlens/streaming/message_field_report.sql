-- Fields of each topic's messages by kind of value.
WITH messages AS (
    SELECT DISTINCT ON (topic, msg_partition, msg_offset) topic, msg_ts, value FROM order_messages
    WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
), fields AS (
    SELECT topic, msg_ts, f.key AS field, CASE f.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
    FROM messages, json_each(value) f
)
SELECT topic, field, kind, count(*) AS messages, CASE topic
           WHEN 'shop.orders' THEN field IN ('order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
               'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date',
               'order_estimated_delivery_date')
           WHEN 'shop.order_items' THEN field IN ('order_id', 'order_item_id', 'product_id', 'seller_id',
               'shipping_limit_date', 'price', 'freight_value')
           ELSE field IN ('order_id', 'payment_type', 'payment_value') END AS declared,
       min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM fields GROUP BY ALL
