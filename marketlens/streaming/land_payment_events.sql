-- Messages of shop.payments, each (partition, offset) once, that are JSON objects with an
-- order id, decoded into order id, type and value plus arrival columns.
SELECT json_extract_string(j, '$.order_id') AS order_id,
       json_extract_string(j, '$.payment_type') AS payment_type,
       TRY_CAST(json_extract_string(j, '$.payment_value') AS DOUBLE) AS payment_value,
       msg_partition, msg_offset, msg_ts
FROM (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM (SELECT DISTINCT * FROM order_messages WHERE topic = 'shop.payments') AS d
) AS m
WHERE json_extract_string(j, '$.order_id') IS NOT NULL
