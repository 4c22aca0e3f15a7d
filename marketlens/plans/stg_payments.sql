-- Positive payments of a defined type: history rows plus the latest streamed payment per order.
SELECT order_id, payment_type, payment_value
FROM (
    SELECT order_id, payment_type, CAST(payment_value AS DECIMAL(18,2)) AS payment_value
    FROM payment_history
    UNION ALL
    SELECT order_id, payment_type,
           TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(18,2)) AS payment_value
    FROM compact_payment_landing
) AS unified
WHERE payment_value > 0 AND payment_type <> 'not_defined'
