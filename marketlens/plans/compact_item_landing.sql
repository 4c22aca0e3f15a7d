-- Latest landed row per (order id, line number).
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
       freight_value, msg_partition, msg_offset, msg_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
                                 ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM line_landing
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
) AS ranked
WHERE rn = 1
