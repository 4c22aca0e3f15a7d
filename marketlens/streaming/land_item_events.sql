-- Messages of shop.order_items, each (partition, offset) once, that are JSON objects with
-- an order id, decoded into the seven item fields plus arrival columns.
SELECT json_extract_string(j, '$.order_id') AS order_id,
       TRY_CAST(json_extract_string(j, '$.order_item_id') AS INTEGER) AS order_item_id,
       json_extract_string(j, '$.product_id') AS product_id,
       json_extract_string(j, '$.seller_id') AS seller_id,
       json_extract_string(j, '$.shipping_limit_date') AS shipping_limit_date,
       TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(j, '$.freight_value') AS DOUBLE) AS freight_value,
       msg_partition, msg_offset, msg_ts
FROM (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM (SELECT DISTINCT * FROM order_messages WHERE topic = 'shop.order_items') AS d
) AS m
WHERE json_extract_string(j, '$.order_id') IS NOT NULL
