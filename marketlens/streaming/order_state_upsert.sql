-- Latest landed order message per order id: its eight fields and its time.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, msg_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM land_order_events
) AS ranked
WHERE rn = 1
