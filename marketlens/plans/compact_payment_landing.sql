-- Latest landed payment per order id; a correction replaces the first payment.
SELECT order_id, payment_type, payment_value, msg_partition, msg_offset, msg_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM payment_landing
    WHERE order_id IS NOT NULL
) AS ranked
WHERE rn = 1
