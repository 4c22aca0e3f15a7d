-- Present, non-empty landed time texts (compacted rows) that are not ISO date and time
-- (T or space, optional fraction, optional Z or offset), or name an impossible time.
WITH texts AS (
    SELECT 'order_landing' AS table_name, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS t FROM compact_order_landing
    UNION ALL SELECT 'order_landing', 'order_approved_at', order_approved_at FROM compact_order_landing
    UNION ALL SELECT 'order_landing', 'order_delivered_carrier_date', order_delivered_carrier_date FROM compact_order_landing
    UNION ALL SELECT 'order_landing', 'order_delivered_customer_date', order_delivered_customer_date FROM compact_order_landing
    UNION ALL SELECT 'order_landing', 'order_estimated_delivery_date', order_estimated_delivery_date FROM compact_order_landing
    UNION ALL SELECT 'line_landing', 'shipping_limit_date', shipping_limit_date FROM compact_item_landing
)
SELECT table_name, column_name,
       CAST(count(*) FILTER (WHERE t IS NOT NULL AND t <> '' AND NOT coalesce(
           regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
           AND try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL,
           false)) AS BIGINT) AS failures
FROM texts
GROUP BY table_name, column_name
