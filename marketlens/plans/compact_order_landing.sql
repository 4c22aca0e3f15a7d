-- Latest landed row per order id: greatest msg_ts, then msg_partition, then msg_offset.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, msg_partition, msg_offset, msg_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM order_landing
    WHERE order_id IS NOT NULL
) AS ranked
WHERE rn = 1
