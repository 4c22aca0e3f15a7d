-- Messages of shop.orders, each (partition, offset) once, that are JSON objects with an
-- order id, decoded into the eight order fields plus arrival columns.
SELECT json_extract_string(j, '$.order_id') AS order_id,
       json_extract_string(j, '$.customer_id') AS customer_id,
       json_extract_string(j, '$.order_status') AS order_status,
       json_extract_string(j, '$.order_purchase_timestamp') AS order_purchase_timestamp,
       json_extract_string(j, '$.order_approved_at') AS order_approved_at,
       json_extract_string(j, '$.order_delivered_carrier_date') AS order_delivered_carrier_date,
       json_extract_string(j, '$.order_delivered_customer_date') AS order_delivered_customer_date,
       json_extract_string(j, '$.order_estimated_delivery_date') AS order_estimated_delivery_date,
       msg_partition, msg_offset, msg_ts
FROM (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM (SELECT DISTINCT * FROM order_messages WHERE topic = 'shop.orders') AS d
) AS m
WHERE json_extract_string(j, '$.order_id') IS NOT NULL
